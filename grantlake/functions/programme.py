"""Programme labels and call years derived from programme codes and calls.

A project export names its funding programme only by a machine code (such as
``HORIZON.1.2``) and a call identifier (such as ``ERC-2025-COG``).  These
expressions turn them into a short family label, refine the two large
families (frontier research and fellowships) into grant types, and find the
call year.  All rules are plain Column expressions built once from the tables
below; they run in the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.functions.dates import LOAD_FORMATS, year_of
from grantlake.functions.text import _col

# Programme-code prefixes and their family labels (37 entries).  The longest
# prefix that a code starts with wins; matching is case-sensitive and ignores
# segment boundaries.
PROGRAMME_PREFIXES: dict[str, str] = {
    "HORIZON.1.1": "ERC",
    "HORIZON.1.2": "MSCA",
    "HORIZON.1.3": "Research Infrastructures",
    "HORIZON.2.1": "Health",
    "HORIZON.2.2": "Culture, Creativity & Inclusive Society",
    "HORIZON.2.3": "Civil Security for Society",
    "HORIZON.2.4": "Digital, Industry & Space",
    "HORIZON.2.5": "Climate, Energy & Mobility",
    "HORIZON.2.6": "Food, Bioeconomy & Environment",
    "HORIZON.3.1": "European Innovation Council (EIC)",
    "HORIZON.3.2": "European Innovation Ecosystems",
    "HORIZON.4.1": "Widening Participation",
    "HORIZON.4.2": "Reforming the R&I System",
    "H2020-EU.1.1": "ERC",
    "H2020-EU.1.2": "Future & Emerging Technologies (FET)",
    "H2020-EU.1.3": "MSCA",
    "H2020-EU.1.4": "Research Infrastructures",
    "H2020-EU.2.1": "Industrial Leadership (LEIT)",
    "H2020-EU.2.2": "Access to Risk Finance",
    "H2020-EU.2.3": "Innovation in SMEs",
    "H2020-EU.3.1": "Health",
    "H2020-EU.3.2": "Food Security & Bioeconomy",
    "H2020-EU.3.3": "Secure, Clean & Efficient Energy",
    "H2020-EU.3.4": "Smart, Green & Integrated Transport",
    "H2020-EU.3.5": "Climate Action & Environment",
    "H2020-EU.3.6": "Inclusive & Reflective Societies",
    "H2020-EU.3.7": "Secure Societies",
    "H2020-EU.3": "Societal Challenges",
    "H2020-EU.5": "Science with & for Society",
    "H2020-Euratom": "Euratom",
    "FP7-IDEAS-ERC": "ERC",
    "FP7-PEOPLE": "MSCA",
    "FP7-HEALTH": "Health",
    "FP7-ICT": "ICT",
    "FP7-SSH": "Socio-economic Sciences & Humanities",
    "FP7-SME": "Research for SMEs",
    "FP7-JTI": "Joint Technology Initiatives",
}

# Keywords tried in order as substrings of the upper-cased call when the code
# has no known prefix, with the family each one gives.
CALL_KEYWORDS: list[tuple[str, str]] = [
    ("ERC", "ERC"),
    ("MSCA", "MSCA"),
    ("EIC", "European Innovation Council (EIC)"),
    ("FET", "Future & Emerging Technologies (FET)"),
    ("INFRA", "Research Infrastructures"),
    ("PHC", "Health"),
    ("SC1", "Health"),
    ("ICT", "ICT"),
]

# Frontier-research grant types by whole call token, in priority order.
ERC_GRANT_TOKENS: list[tuple[str, str]] = [
    ("STG", "ERC StG"),
    ("COG", "ERC CoG"),
    ("ADG", "ERC AdG"),
    ("SYG", "ERC SyG"),
    ("POC", "ERC PoC"),
]

# Fellowship action types: doctoral networks, then postdoctoral fellowships.
MSCA_DN_TOKENS = ["DN", "ITN"]
MSCA_PF_TOKENS = ["PF", "IF", "IEF", "IIF", "IOF", "GF"]

_TOKEN_SPLIT = r"[^A-Z0-9]+"


def call_token_list(call: Column | str) -> Column:
    """Upper-case alphanumeric runs of a call, in order of appearance.

    Letters outside ASCII act as separators; NULL gives an empty array.
    """
    parts = F.split(F.upper(_col(call)), _TOKEN_SPLIT)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def call_tokens(call: Column | str) -> Column:
    """The sorted set of upper-case alphanumeric tokens of a call."""
    return F.array_sort(F.array_distinct(call_token_list(call)))


def _family_cases(code: Column | str, call: Column | str, erc: Column | None, msca: Column | None) -> Column:
    """The family rules as one expression; ERC and MSCA branches may be refined.

    ``erc`` and ``msca`` replace the plain family names in their branches,
    so the label is a single CASE and the family is never evaluated twice.
    """
    code_c = _col(code)
    norm = F.rtrim(code_c, F.lit("."))
    call_up = F.upper(_col(call))

    def value(label: str) -> Column:
        if label == "ERC" and erc is not None:
            return erc
        if label == "MSCA" and msca is not None:
            return msca
        return F.lit(label)

    by_prefix = None
    for prefix in sorted(PROGRAMME_PREFIXES, key=len, reverse=True):
        cond = norm.startswith(F.lit(prefix))
        val = value(PROGRAMME_PREFIXES[prefix])
        by_prefix = F.when(cond, val) if by_prefix is None else by_prefix.when(cond, val)
    by_call = None
    for keyword, label in CALL_KEYWORDS:
        cond = call_up.contains(F.lit(keyword))
        by_call = F.when(cond, value(label)) if by_call is None else by_call.when(cond, value(label))
    root = F.nullif(F.regexp_extract(code_c, r"^([^.-]*)", 1), F.lit(""))
    return F.coalesce(by_prefix, by_call, root)


def programme_family(code: Column | str, call: Column | str) -> Column:
    """Coarse funding family of a (cleaned) programme code and call identifier.

    1. Longest known prefix of the code with its trailing dots removed.
    2. Else the first call keyword found in the upper-cased call.
    3. Else the code up to its first '-' or '.'; else NULL.
    """
    return _family_cases(code, call, None, None)


def erc_sublabel(tokens: Column) -> Column:
    """'ERC StG' ... 'ERC PoC' for the first grant-type token present, else 'ERC'."""
    out = None
    for token, label in ERC_GRANT_TOKENS:
        cond = F.array_contains(tokens, token)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("ERC"))


def msca_sublabel(tokens: Column) -> Column:
    """'MSCA DN', else 'MSCA PF', else 'MSCA', from whole call tokens."""
    dn = F.array(*[F.lit(t) for t in MSCA_DN_TOKENS])
    pf = F.array(*[F.lit(t) for t in MSCA_PF_TOKENS])
    return (
        F.when(F.arrays_overlap(tokens, dn), F.lit("MSCA DN"))
        .when(F.arrays_overlap(tokens, pf), F.lit("MSCA PF"))
        .otherwise(F.lit("MSCA"))
    )


def refine_label(family: Column, tokens: Column) -> Column:
    """Refine the ERC and MSCA families by call tokens; other families stay."""
    return (
        F.when(family == "ERC", erc_sublabel(tokens))
        .when(family == "MSCA", msca_sublabel(tokens))
        .otherwise(family)
    )


def programme_label(code: Column | str, call: Column | str) -> Column:
    """Programme label of a (cleaned) code and call: family, refined."""
    tokens = call_token_list(call)
    return _family_cases(code, call, erc_sublabel(tokens), msca_sublabel(tokens))


def call_year(call: Column | str, start_year: Column) -> Column:
    """First '20dd' anywhere in the call (no boundary check), else the start year."""
    found = F.nullif(F.regexp_extract(_col(call), r"(20[0-9]{2})", 1), F.lit(""))
    return F.coalesce(found.try_cast("bigint"), start_year.cast("bigint"))


def call_year_boundary(call: Column | str, start_year: Column) -> Column:
    """First call token that is exactly '20dd', else the start year."""
    years = F.filter(call_token_list(call), lambda t: t.rlike(r"^20[0-9]{2}$"))
    first = F.try_element_at(years, F.lit(1))
    return F.coalesce(first.try_cast("bigint"), start_year.cast("bigint"))


def start_year_of(start_date_text: Column | str) -> Column:
    """Start year from raw start-date text, using the load formats."""
    return year_of(start_date_text, LOAD_FORMATS)
