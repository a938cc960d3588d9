"""Model year, make, model and trim from a free-text listing title.

Classification is rule data folded into ``CASE WHEN`` chains of substring
tests, so it stays a native expression.  Callers may pass their own rules;
the defaults describe the hybrid SUVs the crawler follows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model years looked for in a title, in the order they are tried.  The first
# one found anywhere in the title wins, even inside a longer number.
YEAR_ORDER = ["2025", "2024", "2023", "2026", "2022", "2021", "2020", "2019"]


@dataclass(frozen=True)
class TrimRule:
    """Title contains ``contains`` (and not ``excludes``) -> trim ``label``."""

    contains: str
    label: str
    excludes: str | None = None


@dataclass(frozen=True)
class TitleFamily:
    """A vehicle family: every string in ``contains`` must occur in the title."""

    contains: tuple[str, ...]
    make: str
    model: str
    trims: list[TrimRule] = field(default_factory=list)
    default_trim: str | None = None


def _rules(*pairs: tuple[str, str]) -> list[TrimRule]:
    return [TrimRule(contains, label) for contains, label in pairs]


# Default families, tried top to bottom; trims are tried left to right.  All
# tests ignore case.  Earlier rules shadow later ones on purpose: a
# Volkswagen "SEL" reads as "SE" and any Toyota is a "Rav4".
DEFAULT_TITLE_RULES: list[TitleFamily] = [
    TitleFamily(("Volkswagen",), "Volkswagen", "Tiguan",
                _rules(("Wolfs", "Wolfsburg"), ("R-Line", "R-Line"), (" SE", "SE"),
                       (" SEL", "SEL"), (" S", "S"))),
    TitleFamily(("Honda",), "Honda", "CRV",
                _rules(("Touring", "Touring"), ("-L", "Sport L"), ("Sport", "Sport"))),
    TitleFamily(("Kia",), "Kia", "Sportage",
                _rules(("LX", "LX"), ("EX", "EX"), ("SX", "SX"))),
    TitleFamily(("Subaru",), "Subaru", "Forester",
                _rules(("Limited", "Limited"), ("Premium", "Premium"), ("Sport", "Sport"),
                       ("Touring", "Touring")),
                "N/A"),
    TitleFamily(("Tucson",), "Hyundai", "Tucson",
                _rules(("Line", "N-Line"), ("Blue", "Blue"), ("SEL", "SEL"),
                       ("Limit", "Limited"))),
    TitleFamily(("Mazda",), "Mazda", "cx-50",
                _rules(("Plus", "Prem Plus"), ("Premium", "Prem"), ("Preferred", "Pref"))),
    TitleFamily(("Toyota",), "Toyota", "Rav4",
                _rules(("Wood", "Woodland"), ("SE", "SE"), ("XLE", "XLE"), ("LE", "LE"),
                       ("Limit", "Limited")),
                "N/A"),
    TitleFamily(("Santa Fe",), "Hyundai", "Santa Fe", [], "Santa Fe"),
    TitleFamily(("Escape", "PHEV"), "Ford", "Escape-PHEV",
                [TrimRule("SE", "SE", excludes="base")], "base"),
    TitleFamily(("Escape",), "Ford", "Escape",
                _rules(("Platinum", "Platinum"), ("Titanium", "Titanium"), ("Active", "Active"),
                       ("SE", "SE"), ("Line", "ST-Line"))),
]


def _has(title: Column, text: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(title).contains(text.lower())


def title_year(title: Column) -> Column:
    """The first year of ``YEAR_ORDER`` found in the title, as a string, or NULL."""
    expr = None
    for year in YEAR_ORDER:
        expr = (F.when if expr is None else expr.when)(title.contains(year), F.lit(year))
    return expr


def _family_test(title: Column, family: TitleFamily) -> Column:
    test = None
    for text in family.contains:
        test = _has(title, text) if test is None else test & _has(title, text)
    return test


def _trim_of(title: Column, family: TitleFamily) -> Column:
    expr = None
    for rule in family.trims:
        test = _has(title, rule.contains)
        if rule.excludes is not None:
            test = test & ~_has(title, rule.excludes)
        expr = (F.when if expr is None else expr.when)(test, F.lit(rule.label))
    default = F.lit(family.default_trim).cast("string")
    return default if expr is None else expr.otherwise(default)


def _by_family(title: Column, rules: list[TitleFamily], pick) -> Column:
    expr = None
    for family in rules:
        test = _family_test(title, family)
        expr = (F.when if expr is None else expr.when)(test, pick(family))
    return title if expr is None else expr.otherwise(title)


def title_make(title: Column, rules: list[TitleFamily] | None = None) -> Column:
    """Make of the first matching family, else the whole title."""
    return _by_family(title, rules or DEFAULT_TITLE_RULES, lambda f: F.lit(f.make))


def title_model(title: Column, rules: list[TitleFamily] | None = None) -> Column:
    """Model of the first matching family, else the whole title."""
    return _by_family(title, rules or DEFAULT_TITLE_RULES, lambda f: F.lit(f.model))


def title_trim(title: Column, rules: list[TitleFamily] | None = None) -> Column:
    """First matching trim of the first matching family, its default, or the title."""
    return _by_family(title, rules or DEFAULT_TITLE_RULES, lambda f: _trim_of(title, f))


def classify_title(title: Column, rules: list[TitleFamily] | None = None) -> dict[str, Column]:
    """``year``, ``make``, ``model`` and ``trim`` columns for a title."""
    return {
        "year": title_year(title),
        "make": title_make(title, rules),
        "model": title_model(title, rules),
        "trim": title_trim(title, rules),
    }


def in_known_family(rules: list[TitleFamily] | None = None) -> Column:
    """Whether ``model`` and ``trim`` are labels of the rules rather than an unrecognised title.

    The rules and ``YEAR_ORDER`` bound the number of such cohorts.
    """
    families = rules or DEFAULT_TITLE_RULES
    trims = {rule.label for f in families for rule in f.trims} | {f.default_trim for f in families if f.default_trim}
    return F.col("model").isin(sorted({f.model for f in families})) & F.col("trim").isin(sorted(trims))
