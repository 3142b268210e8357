"""Data-quality and KPI checks that return one result row per rule.

Every check runs on the tables as given. Row-level rules (counts, NULLs,
ranges, lengths, precision) on one table are evaluated together in one
aggregate, so a table is scanned once however many rules it has. Rules that
need the distinct offending values (domains, keys, references) group only
the offending rows, so a dominant value is combined map-side and only a
handful of rows reach the shuffle. NULL violates range, domain and
reference rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.functions.columns import count_where


# Domains of the categorical roster and posting columns.
DEPARTMENTS = ("Digital Services", "Green Energy Projects", "Clinical Operations", "Corporate Services")
RETIREMENT_BANDS = ("Low", "Medium", "High")
READINESS = ("Not Applicable", "No Successor", "Ready Now", "Ready 1-2 Years", "Ready 3+ Years")
SOURCES = ("scraped_mock", "adzuna_api")
CATEGORIES = ("Tech", "Green Energy", "Healthcare")

ALLOWED_VALUES = {
    "employees": {"department": DEPARTMENTS, "retirement_risk": RETIREMENT_BANDS, "succession_readiness": READINESS},
    "job_postings": {"source": SOURCES, "category": CATEGORIES},
}

REQUIRED_VALUES = {
    "employees": {"department": DEPARTMENTS},
    "job_postings": {"source": SOURCES, "category": CATEGORIES},
}

NOT_NULL = {
    "employees": ("employee_id", "name", "age", "department", "job_title", "salary", "region", "soc_code", "tenure_years"),
    "job_postings": ("job_id", "title", "region", "source"),
}
POPULATED = {"job_postings": ("salary_min", "salary_max")}

# (table, column) -> (low, high) inclusive range, or None for strictly positive.
RANGES = {
    ("employees", "age"): (18, 67),
    ("employees", "salary"): None,
    ("job_postings", "salary_min"): None,
    ("job_postings", "salary_max"): None,
    ("national_stats", "median_pay"): None,
    ("region_factors", "pay_multiplier"): None,
    ("employees", "performance_rating"): (1, 5),
}

# Export text lengths in characters.
MAX_LENGTHS = {
    "employees": {
        "employee_id": 10, "name": 100, "department": 50, "job_title": 100, "region": 50,
        "soc_code": 10, "skills": 500, "retirement_risk": 10, "succession_readiness": 50,
    },
    "job_postings": {
        "job_id": 20, "title": 150, "description": 500, "company": 100, "region": 50,
        "soc_code": 10, "category": 50, "skills_required": 500, "source": 20,
    },
}

# Export numeric precision: (integer digits, decimal places or None for any).
PRECISION = {
    "employees": {"age": (3, None), "salary": (10, None), "tenure_years": (3, 1), "performance_rating": (1, None)},
    "job_postings": {"salary_min": (10, None), "salary_max": (10, None)},
}

UNIQUE_KEYS = {
    "employees": ("employee_id",),
    "job_postings": ("job_id",),
    "occupations": ("soc_code",),
    "skill_terms": ("term",),
    "salary_benchmarks": ("soc_code", "region"),
}

# (fact table, fact column, dimension table, dimension column)
FOREIGN_KEYS = (
    ("employees", "soc_code", "occupations", "soc_code"),
    ("job_postings", "soc_code", "occupations", "soc_code"),
    ("employees", "region", "region_factors", "region"),
    ("job_postings", "region", "region_factors", "region"),
)

RESULT_COLUMNS = ("table_name", "column_name", "rule", "observed", "violations", "passed")


@dataclass(frozen=True)
class RowRule:
    """A rule evaluated as aggregates over one table's rows."""

    column: str | None
    rule: str
    observed: Column
    violations: Column
    observed_min: Column | None = None
    observed_max: Column | None = None

    def packed(self) -> Column:
        return F.struct(
            F.lit(self.column).cast("string").alias("column_name"),
            F.lit(self.rule).alias("rule"),
            self.observed.cast("bigint").alias("observed"),
            (self.observed_min if self.observed_min is not None else F.lit(None)).cast("double").alias("observed_min"),
            (self.observed_max if self.observed_max is not None else F.lit(None)).cast("double").alias("observed_max"),
            self.violations.cast("bigint").alias("violations"),
        )


def evaluate_row_rules(df: DataFrame, table: str, rules: Sequence[RowRule]) -> DataFrame:
    """Evaluate all ``rules`` over ``df`` in one aggregate; one row per rule."""
    return (
        df.agg(F.array(*[r.packed() for r in rules]).alias("r"))
        .select(F.inline("r"))
        .select(F.lit(table).alias("table_name"), "*")
        .withColumn("passed", F.col("violations") == 0)
    )


def _violated(cond: Column) -> Column:
    """Rows where ``cond`` is false or NULL."""
    return count_where(~F.coalesce(cond, F.lit(False)))


# Rule builders ---------------------------------------------------------------


def row_count_rule(bounds: tuple[int | None, int | None] | None = None) -> RowRule:
    """Non-empty, or with ``bounds`` = (minimum, maximum) a row-count range (either end optional)."""
    n = F.count(F.lit(1))
    if bounds is None:
        return RowRule(None, "non_empty", n, F.when(n == 0, 1).otherwise(0))
    low, high = bounds
    ok = F.lit(True)
    if low is not None:
        ok = ok & (n >= low)
    if high is not None:
        ok = ok & (n <= high)
    return RowRule(None, "row_count", n, F.when(ok, 0).otherwise(1))


def null_rules(table: str, required=NOT_NULL, populated=POPULATED) -> list[RowRule]:
    rules = [
        RowRule(c, "not_null", count_where(F.col(c).isNull()), count_where(F.col(c).isNull()))
        for c in required.get(table, ())
    ]
    for c in populated.get(table, ()):
        present = F.count(F.col(c))
        rules.append(RowRule(c, "populated", present, F.when(present == 0, 1).otherwise(0)))
    return rules


def range_rules(table: str, ranges=RANGES) -> list[RowRule]:
    rules = []
    for (t, c), bounds in ranges.items():
        if t != table:
            continue
        col = F.col(c)
        if bounds is None:
            rule, ok = "positive", col > 0
        else:
            rule, ok = "range", col.between(bounds[0], bounds[1])
        rules.append(RowRule(c, rule, F.lit(None), _violated(ok), F.min(col), F.max(col)))
    return rules


def beyond_precision(column: str, digits: int, decimals: int | None) -> Column:
    """Whether a number has more than ``digits`` before the point or more than ``decimals`` after it."""
    value = F.col(column).cast("double")
    over = F.abs(value) >= F.lit(float(10**digits))
    if decimals is not None:
        scaled = value * F.lit(float(10**decimals))
        over = over | (F.abs(scaled - F.round(scaled)) > F.lit(1e-6))
    return over


def limit_rules(table: str, lengths=MAX_LENGTHS, precision=PRECISION) -> list[RowRule]:
    rules = []
    for c, limit in lengths.get(table, {}).items():
        length = F.length(F.col(c))
        rules.append(RowRule(c, "max_length", F.max(length), count_where(length > limit)))
    for c, (digits, decimals) in precision.get(table, {}).items():
        magnitude = F.abs(F.col(c).cast("double"))
        rules.append(RowRule(c, "precision", F.max(magnitude).cast("bigint"), count_where(beyond_precision(c, digits, decimals))))
    return rules


# Checks ----------------------------------------------------------------------


def _finish(frames: Iterable[DataFrame], columns: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*columns)


def check_row_counts(tables: Mapping[str, DataFrame], bounds: Mapping[str, tuple] | None = None) -> DataFrame:
    """Every table is non-empty (or within its ``bounds`` range); reports its row count."""
    bounds = bounds or {}
    return _finish(evaluate_row_rules(df, name, [row_count_rule(bounds.get(name))]) for name, df in tables.items())


def check_nulls(tables: Mapping[str, DataFrame], required=NOT_NULL, populated=POPULATED) -> DataFrame:
    """Required columns hold no NULLs; optional columns hold at least one value."""
    names = dict.fromkeys(list(required) + list(populated))
    return _finish(evaluate_row_rules(tables[t], t, null_rules(t, required, populated)) for t in names if t in tables)


def check_ranges(tables: Mapping[str, DataFrame], ranges=RANGES) -> DataFrame:
    """Inclusive ranges and positivity, with the observed minimum and maximum."""
    names = dict.fromkeys(t for t, _ in ranges)
    frames = [evaluate_row_rules(tables[t], t, range_rules(t, ranges)) for t in names if t in tables]
    return _finish(frames, ("table_name", "column_name", "rule", "observed_min", "observed_max", "violations", "passed"))


def check_column_limits(tables: Mapping[str, DataFrame], lengths=MAX_LENGTHS, precision=PRECISION) -> DataFrame:
    """Text lengths and numeric precision fit the declared export limits."""
    names = dict.fromkeys(list(lengths) + list(precision))
    return _finish(
        evaluate_row_rules(tables[t], t, limit_rules(t, lengths, precision)) for t in names if t in tables
    )


def _per_column_summary(
    offenders: DataFrame, table: str, columns: Sequence[str], rule: str, observed_col: str = "value"
) -> DataFrame:
    """One result row per column from offending ``(column_name, value, n)`` groups.

    ``observed`` counts distinct non-NULL offending values; ``violations``
    counts offending rows. Columns without offenders report zeros.
    """
    summary = offenders.groupBy("column_name").agg(
        count_where(F.col(observed_col).isNotNull()).alias("observed"),
        F.sum("n").cast("bigint").alias("violations"),
    )
    packed = summary.agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("observed", "violations")))).alias("m")
    )
    rows = []
    for c in columns:
        entry = F.try_element_at(F.col("m"), F.lit(c))
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.coalesce(entry["observed"], F.lit(0)).cast("bigint").alias("observed"),
                F.coalesce(entry["violations"], F.lit(0)).cast("bigint").alias("violations"),
            )
        )
    return packed.select(F.inline(F.array(*rows))).withColumn("passed", F.col("violations") == 0)


def _offending_pairs(df: DataFrame, bad: Mapping[str, Column]) -> DataFrame:
    """Distinct ``(column_name, value)`` pairs breaking a rule, with row counts, in one scan.

    Each row contributes one pair per column it breaks; pairs are combined
    map-side, so a dominant bad value costs one row per task in the shuffle.
    """
    pairs = F.array(
        *[
            F.when(cond, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
            for c, cond in bad.items()
        ]
    )
    return (
        df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_allowed_values(tables: Mapping[str, DataFrame], domains=ALLOWED_VALUES) -> DataFrame:
    """Categorical columns hold only values of their domain (exact, case-sensitive).

    All domain rules of a table are evaluated in one scan of it.
    """
    frames = []
    for table, columns in domains.items():
        bad = {c: ~F.coalesce(F.col(c).isin(*domain), F.lit(False)) for c, domain in columns.items()}
        offenders = _offending_pairs(tables[table], bad)
        frames.append(_per_column_summary(offenders, table, list(columns), "allowed_values"))
    return _finish(frames)


def check_required_values(tables: Mapping[str, DataFrame], expected=REQUIRED_VALUES) -> DataFrame:
    """Every expected value occurs at least once; observed = values never seen."""
    frames = []
    for table, columns in expected.items():
        rules = []
        for column, values in columns.items():
            missing = sum((F.when(count_where(F.col(column) == v) == 0, 1).otherwise(0) for v in values), F.lit(0))
            rules.append(RowRule(column, "required_values", missing, missing))
        frames.append(evaluate_row_rules(tables[table], table, rules))
    return _finish(frames)


def check_unique(tables: Mapping[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Keys are unique; observed = repeated key values, violations = rows carrying them."""
    frames = []
    for table, cols in keys.items():
        if table not in tables:
            continue
        repeats = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        frames.append(
            repeats.agg(
                F.count(F.lit(1)).alias("observed"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("column_name"),
                F.lit("unique").alias("rule"),
                "observed",
                "violations",
                (F.col("violations") == 0).alias("passed"),
            )
        )
    return _finish(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """Fact codes and regions missing from their dimension (NULL counts as missing).

    All references of one fact are checked in one scan of it: distinct
    (column, value) pairs are combined map-side, then anti-joined with the
    (size-checked, broadcast) dimension keys.
    """
    frames = []
    for fact in dict.fromkeys(r[0] for r in references):
        refs = [r for r in references if r[0] == fact]
        everything = {column: F.lit(True) for _, column, _, _ in refs}
        values = _offending_pairs(tables[fact], everything)
        known = None
        for _, column, dim, dim_column in refs:
            keys = tables[dim].select(F.lit(column).alias("column_name"), F.col(dim_column).cast("string").alias("value"))
            known = keys if known is None else known.unionByName(keys)
        orphans = values.join(known.filter(F.col("value").isNotNull()).distinct(), ["column_name", "value"], "left_anti")
        frames.append(_per_column_summary(orphans, fact, [c for _, c, _, _ in refs], "foreign_key"))
    return _finish(frames)


@dataclass(frozen=True)
class KpiTarget:
    """A cohort metric compared with a target.

    ``cohort`` names one of the metric tables passed to :func:`check_kpis`;
    ``where`` selects the cohort's row by exact column values. With
    ``tolerance`` set the check passes when ``|observed - target| <
    tolerance``; otherwise when ``observed >= target``.
    """

    kpi: str
    cohort: str
    where: tuple[tuple[str, str], ...]
    metric: str
    target: float
    tolerance: float | None
    severity: str


DEFAULT_KPIS = (
    KpiTarget(
        "platform_developer_london_gap",
        "salary_gap_staged",
        (("soc_code", "2133"), ("job_title", "Platform Developer"), ("region", "London")),
        "salary_gap_percentage",
        -19.0,
        2.0,
        "error",
    ),
    KpiTarget(
        "plant_operator_retirement_floor",
        "market_succession_risk",
        (("soc_code", "8124"), ("job_title", "Plant Control Operator")),
        "pct_retirement_risk_5yr",
        20.0,
        None,
        "warning",
    ),
)


def check_kpis(metrics: Mapping[str, DataFrame], targets: Sequence[KpiTarget] = DEFAULT_KPIS) -> DataFrame:
    """One row per target; a missing cohort gives a NULL observation and fails."""
    frames = []
    for t in targets:
        cond = F.lit(True)
        for column, value in t.where:
            cond = cond & (F.col(column) == value)
        observed = F.max(F.col(t.metric).cast("double"))
        if t.tolerance is not None:
            ok = F.abs(F.col("observed") - F.lit(t.target)) < F.lit(t.tolerance)
        else:
            ok = F.col("observed") >= F.lit(t.target)
        frames.append(
            metrics[t.cohort]
            .filter(cond)
            .agg(observed.alias("observed"))
            .select(
                F.lit(t.kpi).alias("kpi"),
                "observed",
                F.lit(float(t.target)).alias("target"),
                F.coalesce(ok, F.lit(False)).alias("passed"),
                F.lit(t.severity).alias("severity"),
            )
        )
    return _finish(frames, ("kpi", "observed", "target", "passed", "severity"))


def data_quality_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rules over all tables, one row per rule.

    Row-level rules of a table (count, NULLs, ranges, lengths, precision,
    required values) are fused into one aggregate per table.
    """
    fused: dict[str, list[RowRule]] = {}
    for name in tables:
        if name == "salary_benchmarks":
            continue
        fused.setdefault(name, []).append(row_count_rule())
    for name in NOT_NULL:
        fused.setdefault(name, []).extend(null_rules(name))
    for name in dict.fromkeys(t for t, _ in RANGES):
        fused.setdefault(name, []).extend(range_rules(name))
    for name in MAX_LENGTHS:
        fused.setdefault(name, []).extend(limit_rules(name))
    for name, columns in REQUIRED_VALUES.items():
        for column, values in columns.items():
            missing = sum((F.when(count_where(F.col(column) == v) == 0, 1).otherwise(0) for v in values), F.lit(0))
            fused.setdefault(name, []).append(RowRule(column, "required_values", missing, missing))
    frames = [evaluate_row_rules(tables[name], name, rules) for name, rules in fused.items() if name in tables]
    frames += [check_allowed_values(tables), check_unique(tables), check_foreign_keys(tables)]
    columns = ("table_name", "column_name", "rule", "violations", "passed")
    return _finish([f.select(*columns) for f in frames], columns)


def quarantine_reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the given order (an empty array if none)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks]),
        lambda r: r.isNotNull(),
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _lst(values: Iterable[str]) -> str:
    return ", ".join(_q(v) for v in values)


def _union(parts: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(parts)


COUNTED_TABLES = (
    "employees", "job_postings", "posting_responses", "job_descriptions", "stat_responses", "occupations",
    "national_stats", "region_factors", "sector_rates", "title_phrases", "skill_terms",
)

CHECK_ROW_COUNTS_SQL = _union(
    f"SELECT '{t}' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'non_empty' AS rule, count(*) AS observed, "
    f"CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, count(*) > 0 AS passed FROM {t}"
    for t in COUNTED_TABLES
)

CHECK_NULLS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS observed, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
        for t, cols in NOT_NULL.items()
        for c in cols
    ]
    + [
        f"SELECT '{t}', '{c}', 'populated', count({c}), CAST(CASE WHEN count({c}) = 0 THEN 1 ELSE 0 END AS BIGINT), "
        f"count({c}) > 0 FROM {t}"
        for t, cols in POPULATED.items()
        for c in cols
    ]
)


def _range_sql(t: str, c: str, bounds) -> str:
    ok = f"{c} > 0" if bounds is None else f"{c} BETWEEN {bounds[0]} AND {bounds[1]}"
    rule = "positive" if bounds is None else "range"
    bad = f"count(*) FILTER (WHERE NOT coalesce({ok}, false))"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, CAST(min({c}) AS DOUBLE) AS observed_min, "
        f"CAST(max({c}) AS DOUBLE) AS observed_max, {bad} AS violations, {bad} = 0 AS passed FROM {t}"
    )


CHECK_RANGES_SQL = _union(_range_sql(t, c, b) for (t, c), b in RANGES.items())


def _allowed_sql(t: str, c: str, domain) -> str:
    bad = f"NOT coalesce({c} IN ({_lst(domain)}), false)"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'allowed_values' AS rule, "
        f"count(DISTINCT {c}) FILTER (WHERE {bad}) AS observed, count(*) FILTER (WHERE {bad}) AS violations, "
        f"count(*) FILTER (WHERE {bad}) = 0 AS passed FROM {t}"
    )


CHECK_ALLOWED_VALUES_SQL = _union(_allowed_sql(t, c, d) for t, cols in ALLOWED_VALUES.items() for c, d in cols.items())


def _required_sql(t: str, c: str, values) -> str:
    missing = f"(SELECT count(*) FROM (VALUES {', '.join(f'({_q(v)})' for v in values)}) x(v) WHERE v NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL))"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'required_values' AS rule, {missing} AS observed, "
        f"{missing} AS violations, {missing} = 0 AS passed"
    )


CHECK_REQUIRED_VALUES_SQL = _union(_required_sql(t, c, v) for t, cols in REQUIRED_VALUES.items() for c, v in cols.items())


def _unique_sql(t: str, cols, source: str) -> str:
    keys = ", ".join(cols)
    return (
        f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS column_name, 'unique' AS rule, count(*) AS observed, "
        f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violations, coalesce(sum(n), 0) = 0 AS passed "
        f"FROM (SELECT {keys}, count(*) AS n FROM {source} GROUP BY {keys} HAVING count(*) > 1) d"
    )


def _unique_union() -> str:
    from talentlens.operators.benchmarks import SALARY_BENCHMARKS_SQL

    return _union(
        _unique_sql(t, cols, f"({SALARY_BENCHMARKS_SQL}) sb" if t == "salary_benchmarks" else t)
        for t, cols in UNIQUE_KEYS.items()
    )


CHECK_UNIQUE_SQL = _unique_union()


def _fk_sql(fact: str, c: str, dim: str, dc: str) -> str:
    orphan = f"({c} IS NULL OR {c} NOT IN (SELECT {dc} FROM {dim} WHERE {dc} IS NOT NULL))"
    return (
        f"SELECT '{fact}' AS table_name, '{c}' AS column_name, 'foreign_key' AS rule, "
        f"count(DISTINCT {c}) FILTER (WHERE {orphan}) AS observed, count(*) FILTER (WHERE {orphan}) AS violations, "
        f"count(*) FILTER (WHERE {orphan}) = 0 AS passed FROM {fact}"
    )


CHECK_FOREIGN_KEYS_SQL = _union(_fk_sql(*ref) for ref in FOREIGN_KEYS)


def _limits_sql(t: str) -> list[str]:
    parts = []
    for c, limit in MAX_LENGTHS.get(t, {}).items():
        bad = f"count(*) FILTER (WHERE length({c}) > {limit})"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_length' AS rule, CAST(max(length({c})) AS BIGINT) AS observed, "
            f"{bad} AS violations, {bad} = 0 AS passed FROM {t}"
        )
    for c, (digits, decimals) in PRECISION.get(t, {}).items():
        over = f"abs(CAST({c} AS DOUBLE)) >= {float(10**digits)}::DOUBLE"
        if decimals is not None:
            s = f"(CAST({c} AS DOUBLE) * {float(10**decimals)}::DOUBLE)"
            over = f"({over} OR abs({s} - round({s})) > 1e-6::DOUBLE)"
        bad = f"count(*) FILTER (WHERE {over})"
        parts.append(
            f"SELECT '{t}', '{c}', 'precision', CAST(trunc(max(abs(CAST({c} AS DOUBLE)))) AS BIGINT), {bad}, {bad} = 0 FROM {t}"
        )
    return parts


CHECK_COLUMN_LIMITS_SQL = _union(p for t in MAX_LENGTHS for p in _limits_sql(t))

DATA_QUALITY_SUITE_SQL = _union(
    f"SELECT table_name, column_name, rule, violations, passed FROM ({sql}) s{i}"
    for i, sql in enumerate(
        [
            CHECK_ROW_COUNTS_SQL, CHECK_NULLS_SQL, CHECK_RANGES_SQL, CHECK_ALLOWED_VALUES_SQL,
            CHECK_REQUIRED_VALUES_SQL, CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_COLUMN_LIMITS_SQL,
        ]
    )
)


def _kpis_sql() -> str:
    from talentlens.operators.analyses import MARKET_SUCCESSION_RISK_SQL, SALARY_GAP_STAGED_SQL

    sources = {"salary_gap_staged": SALARY_GAP_STAGED_SQL, "market_succession_risk": MARKET_SUCCESSION_RISK_SQL}
    parts = []
    for t in DEFAULT_KPIS:
        where = " AND ".join(f"{c} = {_q(v)}" for c, v in t.where)
        obs = f"(SELECT max(CAST({t.metric} AS DOUBLE)) FROM ({sources[t.cohort]}) m WHERE {where})"
        ok = f"abs({obs} - {t.target}::DOUBLE) < {t.tolerance}::DOUBLE" if t.tolerance is not None else f"{obs} >= {t.target}::DOUBLE"
        parts.append(
            f"SELECT '{t.kpi}' AS kpi, {obs} AS observed, {t.target}::DOUBLE AS target, coalesce({ok}, false) AS passed, "
            f"'{t.severity}' AS severity"
        )
    return _union(parts)


CHECK_KPIS_SQL = _kpis_sql()
