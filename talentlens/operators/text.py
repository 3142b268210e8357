"""Skill extraction from job descriptions.

N-grams are built on the executors from each document's token array and cut
down to vocabulary terms by a broadcast hash join in the same stage, so only
matched terms (at most one row per document and term after map-side
combining) reach a shuffle. Document frequency is one small aggregate over
those rows; the per-document normalisation and ranking run over groups that
hold at most one row per vocabulary term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.joins import spread
from talentlens.functions.text import CASING_OVERRIDES, WORD_CHAR_CLASS, canonical_case, ngrams, tokens
from talentlens.session import checkpoint_root

MAX_NGRAM = 3
SCORE_DIGITS = 4


def canonical_casing(skill_terms: DataFrame) -> DataFrame:
    """Display casing of every vocabulary term."""
    return skill_terms.select("ordinal", "term", canonical_case(F.col("term")).alias("cased"))


def _vocabulary(skill_terms: DataFrame) -> DataFrame:
    return canonical_casing(skill_terms)


def term_counts(docs: DataFrame, skill_terms: DataFrame, max_n: int = MAX_NGRAM) -> DataFrame:
    """Occurrences of each vocabulary term as a 1..max_n-gram in each document."""
    # Every result is keyed by document id, so documents without one are skipped.
    keyed = docs.filter(F.col("jd_id").isNotNull()).select("jd_id", "description_text")
    toks = spread(keyed).select("jd_id", tokens("description_text").alias("toks"))
    grams = toks.select("jd_id", F.explode(F.concat(*[ngrams(F.col("toks"), n) for n in range(1, max_n + 1)])).alias("gram"))
    vocab = _vocabulary(skill_terms).select("ordinal", "term")
    return (
        grams.join(vocab, grams["gram"] == vocab["term"])
        .groupBy("jd_id", "ordinal", "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )


def tfidf_scores(docs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Smoothed TF-IDF of each matched term, L2-normalised per document.

    ``weight = count * (ln((1 + N) / (1 + df)) + 1)`` where ``N`` counts every
    document, matched or not, and ``df`` the documents holding the term.
    """
    # The counts feed both the weights and the document frequencies; they are
    # small (at most one row per document and term), so they are written once
    # to the checkpoint folder and the text is tokenised a single time.
    checkpoint_root(docs.sparkSession)
    counts = term_counts(docs, skill_terms).checkpoint(eager=True)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    doc_freq = counts.groupBy("ordinal").agg(F.count(F.lit(1)).alias("df"))
    idf = doc_freq.crossJoin(F.broadcast(n_docs)).select(
        "ordinal",
        (F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )
    weighted = counts.join(idf, "ordinal").withColumn("weight", F.col("term_count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("jd_id")))
    return weighted.select("jd_id", "ordinal", "term", (F.col("weight") / norm).alias("score"))


def _profile_rows(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Attach ranked skill arrays to every document; no match gives '' and 0."""
    meta = docs.select("jd_id", "job_title", "soc_code")
    joined = meta.join(ranked, "jd_id", "left")
    skills = F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    return joined.select(
        "jd_id",
        "job_title",
        "soc_code",
        F.array_join(skills, ";").alias("extracted_skills"),
        F.size(skills).cast("int").alias("skills_count"),
    )


def skill_profiles(docs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Each document's skills ranked by TF-IDF score (4 decimals, half-even),
    ties by vocabulary order, recased and joined with ``;``."""
    scores = tfidf_scores(docs, skill_terms)
    cased = _vocabulary(skill_terms).select("ordinal", "cased")
    keyed = scores.join(cased, "ordinal").select(
        "jd_id",
        F.struct(
            (-F.bround(F.col("score"), SCORE_DIGITS)).alias("neg_score"),
            F.col("ordinal"),
            F.col("cased"),
        ).alias("entry"),
    )
    ranked = keyed.groupBy("jd_id").agg(
        F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["cased"]).alias("skills")
    )
    return _profile_rows(docs, ranked)


def regex_skill_profiles(docs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Each document's skills by word-bounded literal matching, in vocabulary order.

    Punctuated terms such as ``node.js`` can match. A document is compared only
    with the terms whose first word it holds, so the work follows its own
    length, however large the vocabulary.
    """
    outside = f"[^{WORD_CHAR_CLASS[1:-1]}]"
    pattern = F.concat(F.lit(f"(^|{outside})\\Q"), "term", F.lit(f"\\E({outside}|$)"))
    first = F.regexp_extract("term", f"{WORD_CHAR_CLASS}+", 0).alias("word")
    vocab = canonical_casing(skill_terms).select(first, F.struct("ordinal", "cased", "term", pattern.alias("pattern")).alias("entry"))
    lowered = spread(docs.select("jd_id", "description_text")).select("jd_id", F.lower("description_text").alias("text"))
    # Terms without any word have '' as their first one.
    words = F.array_distinct(F.concat(F.regexp_extract_all("text", F.lit(f"{WORD_CHAR_CLASS}+"), F.lit(0)), F.array(F.lit(""))))
    likely = lowered.select("jd_id", F.explode(words).alias("word")).join(vocab, "word")
    likely = likely.groupBy("jd_id").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    # A plain substring search gates the word-boundary regex.
    occurs = lambda e: (F.instr(F.col("text"), e["term"]) > 0) & F.regexp_like(F.col("text"), e["pattern"])
    matched = lowered.join(likely, "jd_id").select("jd_id", F.transform(F.filter("entries", occurs), lambda e: e["cased"]).alias("skills"))
    return _profile_rows(docs, matched)


# The same results stated in SQL (DuckDB dialect) ------------------------------

def _casing_sql(expr: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CASING_OVERRIDES.items())
    part = f"coalesce(CASE lower(p) {cases} END, upper(substr(p, 1, 1)) || lower(substr(p, 2)))"
    word = (
        "CASE WHEN contains(w, '-') THEN array_to_string(list_transform(string_split(w, '-'), lambda p: {part}), '-')"
        " WHEN contains(w, '/') THEN array_to_string(list_transform(string_split(w, '/'), lambda p: {part}), '/')"
        " ELSE {single} END"
    ).format(part=part, single=part.replace("(p)", "(w)").replace("(p,", "(w,"))
    return f"array_to_string(list_transform(string_split({expr}, ' '), lambda w: {word}), ' ')"


CANONICAL_CASING_SQL = f"""
SELECT ordinal, term, {_casing_sql("term")} AS cased FROM skill_terms
"""

_GRAMS_SQL = r"""
  WITH tk AS (
    SELECT jd_id, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS pos
    FROM (SELECT jd_id, regexp_extract_all(lower(description_text), '[\p{L}\p{N}_]{2,}') AS t
          FROM job_descriptions) d)
  SELECT jd_id, tok AS gram FROM tk
  UNION ALL
  SELECT a.jd_id, a.tok || ' ' || b.tok FROM tk a JOIN tk b ON b.jd_id = a.jd_id AND b.pos = a.pos + 1
  UNION ALL
  SELECT a.jd_id, a.tok || ' ' || b.tok || ' ' || c.tok FROM tk a
    JOIN tk b ON b.jd_id = a.jd_id AND b.pos = a.pos + 1
    JOIN tk c ON c.jd_id = a.jd_id AND c.pos = a.pos + 2
"""

TERM_COUNTS_SQL = f"""
SELECT g.jd_id, s.ordinal, s.term, count(*) AS term_count
FROM ({_GRAMS_SQL}) g JOIN skill_terms s ON s.term = g.gram
GROUP BY g.jd_id, s.ordinal, s.term
"""

TFIDF_SCORES_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
w AS (
  SELECT c.jd_id, c.ordinal, c.term,
    c.term_count * (ln((1.0::DOUBLE + n.n_docs) / (1.0::DOUBLE + f.df)) + 1.0::DOUBLE) AS weight
  FROM c JOIN (SELECT ordinal, count(*) AS df FROM c GROUP BY ordinal) f USING (ordinal)
  CROSS JOIN (SELECT count(*) AS n_docs FROM job_descriptions) n)
SELECT jd_id, ordinal, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY jd_id)) AS score FROM w
"""

SKILL_PROFILES_SQL = f"""
WITH s AS ({TFIDF_SCORES_SQL}),
cased AS ({CANONICAL_CASING_SQL}),
ranked AS (
  SELECT s.jd_id, string_agg(cased.cased, ';' ORDER BY round(s.score, 4) DESC, s.ordinal) AS skills, count(*) AS n
  FROM s JOIN cased USING (ordinal) GROUP BY s.jd_id)
SELECT d.jd_id, d.job_title, d.soc_code, coalesce(r.skills, '') AS extracted_skills,
  CAST(coalesce(r.n, 0) AS INTEGER) AS skills_count
FROM job_descriptions d LEFT JOIN ranked r USING (jd_id)
"""

REGEX_SKILL_PROFILES_SQL = f"""
WITH cased AS ({CANONICAL_CASING_SQL}),
hits AS (
  SELECT d.jd_id, string_agg(c.cased, ';' ORDER BY c.ordinal) AS skills, count(*) AS n
  FROM job_descriptions d CROSS JOIN cased c
  WHERE regexp_matches(lower(d.description_text),
    '(^|[^\\p{{L}}\\p{{N}}_])\\Q' || c.term || '\\E([^\\p{{L}}\\p{{N}}_]|$)')
  GROUP BY d.jd_id)
SELECT d.jd_id, d.job_title, d.soc_code, coalesce(h.skills, '') AS extracted_skills,
  CAST(coalesce(h.n, 0) AS INTEGER) AS skills_count
FROM job_descriptions d LEFT JOIN hits h USING (jd_id)
"""

TOP_SKILL_PROFILES_SQL = f"""
SELECT jd_id, soc_code, job_title, skills_count, extracted_skills
FROM ({SKILL_PROFILES_SQL}) p ORDER BY skills_count DESC, jd_id LIMIT 3
"""
