"""Tokenising, n-grams and display casing of skill terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Characters that count as part of a word when testing word boundaries.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"

# Display forms that plain capitalisation would get wrong: acronyms and
# brand spellings, keyed by their lower-case form.
CASING_OVERRIDES = {
    "uml": "UML", "html": "HTML", "css": "CSS", "ui": "UI", "ux": "UX",
    "aws": "AWS", "plc": "PLC", "matlab": "MATLAB", "aspen": "ASPEN",
    "fea": "FEA", "hvac": "HVAC", "hv": "HV", "cad": "CAD", "scada": "SCADA",
    "mri": "MRI", "cpr": "CPR", "nmc": "NMC", "git": "Git", "jira": "Jira",
    "figma": "Figma", "sql": "SQL", "it": "IT", "itil": "ITIL", "cdm": "CDM",
    "apis": "APIs", "togaf": "TOGAF", "ci": "CI", "cd": "CD",
    "node.js": "Node.js", "wordpress": "WordPress", "autocad": "AutoCAD",
    "solidworks": "SolidWorks",
}


def tokens(text: Column | str) -> Column:
    """Lower-cased word tokens of ``text`` in order (NULL text gives NULL)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def ngrams(toks: Column, n: int) -> Column:
    """All ``n``-grams of a token array, tokens joined by one space.

    Arrays shorter than ``n`` give an empty array (``sequence`` would count
    down otherwise).
    """
    last = F.size(toks) - F.lit(n)
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def _override_map(overrides: dict[str, str]) -> Column:
    pairs = []
    for key, value in overrides.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def canonical_case(term: Column | str, overrides: dict[str, str] | None = None) -> Column:
    """Display casing of a term.

    Words are split on single spaces; a word holding ``-`` is split on
    ``-``, otherwise one holding ``/`` is split on ``/``. Each part found in
    the override map (by its lower-case form) takes the override; any other
    part gets an upper-case first character and a lower-case rest.
    """
    col = F.col(term) if isinstance(term, str) else term
    table = _override_map(CASING_OVERRIDES if overrides is None else overrides)

    def part(p: Column) -> Column:
        plain = F.concat(F.upper(p.substr(1, 1)), F.lower(p.substr(F.lit(2), F.length(p))))
        return F.coalesce(F.try_element_at(table, F.lower(p)), plain)

    def word(w: Column) -> Column:
        by_dash = F.array_join(F.transform(F.split(w, "-"), part), "-")
        by_slash = F.array_join(F.transform(F.split(w, "/"), part), "/")
        return F.when(F.instr(w, "-") > 0, by_dash).when(F.instr(w, "/") > 0, by_slash).otherwise(part(w))

    return F.array_join(F.transform(F.split(col, " "), word), " ")
