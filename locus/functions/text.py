"""Column functions for names, places and keys.

Each function maps a Column to a Column with built-in Spark expressions only,
so the work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from locus import config

# Unicode white space, the no-break space included (Java's UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"
_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Rule chains test and cut the same intermediate text many times; written
    inline, each use would repeat the whole chain before it and the generated
    code would grow with every rule. Binding it to a lambda variable keeps the
    expression linear in the number of rules.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def strip_ws(c: Column | str) -> Column:
    """Trim surrounding Unicode white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every white-space run into one space and trim the ends."""
    return strip_ws(F.regexp_replace(_col(c), rf"{_WS}+", " "))


def words(c: Column | str) -> Column:
    """Non-empty white-space separated words.

    White-space runs are first turned into one space by a regular expression
    compiled once per task; splitting on a single space then needs no regular
    expression per row.
    """
    return F.filter(F.split(F.regexp_replace(_col(c), rf"{_WS}+", " "), " "), lambda w: w != "")


def camel_case(c: Column | str) -> Column:
    """Camel case: keep upper-case words of up to three characters, capitalise the rest.

    Splits on Unicode white space and joins the words with one space. A word
    stays as typed when it has at most three characters, at least one upper-case
    letter and no lower-case or title-case letter ('TC', 'P/S'); any other word
    gets an upper-case first character and lower-case rest ('HCII' -> 'Hcii').
    Null stays null; applying it twice changes nothing.
    """
    def fmt(w: Column) -> Column:
        keep = (F.char_length(w) <= 3) & w.rlike(r"^[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*$")
        return F.when(keep, w).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
        )

    return F.array_join(F.transform(words(c), fmt), " ")


def clean_place_name(c: Column | str, aliases: dict[str, Iterable[str]] | None = None) -> Column:
    """Standard place spelling: trimmed, camel case, 'Towncouncil' spelled 'Town Council'.

    `aliases` maps a canonical name to whole values that should become it
    (district aliases); none are applied by default. Null stays null.
    """
    out = F.replace(camel_case(c), F.lit("Towncouncil"), F.lit("Town Council"))
    for canonical, variants in (aliases or {}).items():
        out = F.when(out.isin(list(variants)), F.lit(canonical)).otherwise(out)
    return out


def strip_subcounty_qualifier(c: Column | str) -> Column:
    """Spell out town councils, then cut at most one subcounty qualifier.

    ' TC'/' tc'/' Tc' and then 'TC '/'tc '/'Tc ' become 'Town Council'; then the
    first qualifier of ' Subcounty', ' subcounty', ' Sub County', ' sub county',
    ' SC', ' sc', 'SC ', 'sc ' that ends the name is cut from the end, or that
    starts it is cut from the start, and the rest is trimmed. Case matters, so
    'Alpha Sc' is kept.
    """
    s = strip_ws(c)
    for old, new in config.TOWN_COUNCIL_FORMS:
        s = F.replace(s, F.lit(old), F.lit(new))

    def cut(s: Column) -> Column:
        out = None
        for q in config.SUBCOUNTY_QUALIFIERS:
            n = len(q)
            cut_end = strip_ws(F.substring(s, F.lit(1), F.char_length(s) - F.lit(n)))
            cut_start = strip_ws(F.substring(s, F.lit(n + 1), F.char_length(s)))
            if out is None:
                out = F.when(s.endswith(q), cut_end).when(s.startswith(q), cut_start)
            else:
                out = out.when(s.endswith(q), cut_end).when(s.startswith(q), cut_start)
        return out.otherwise(s)

    return let(s, cut)


def strip_parish_qualifier(c: Column | str) -> Column:
    """Cut a final ' Parish' or ' parish' and trim."""

    def cut(s: Column) -> Column:
        out = None
        for q in config.PARISH_QUALIFIERS:
            part = strip_ws(F.substring(s, F.lit(1), F.char_length(s) - F.lit(len(q))))
            out = F.when(s.endswith(q), part) if out is None else out.when(s.endswith(q), part)
        return out.otherwise(s)

    return let(strip_ws(c), cut)


def strip_qualifier(level: str, c: Column | str) -> Column:
    """Qualifier stripping of one level; districts and villages are only trimmed."""
    if level == "subcounty":
        return strip_subcounty_qualifier(c)
    if level == "parish":
        return strip_parish_qualifier(c)
    return strip_ws(c)


def survey_place(level: str, c: Column | str) -> Column:
    """School-survey place cleaning: camel case, then delete level words everywhere.

    Null gives ''. The level words are deleted wherever they occur, inside words
    too ('Scout Hill' -> 'out Hill'); white-space runs then become one space.
    """
    s = F.coalesce(camel_case(strip_ws(c)), F.lit(""))
    for q in config.SURVEY_PLACE_QUALIFIERS[level]:
        s = F.replace(s, F.lit(q), F.lit(""))
    return collapse_ws(s)


def school_name(c: Column | str) -> Column:
    """School-name cleaning: camel case, then the ordered whole-word expansions.

    'P/S' and 'PS' become 'Primary School', 'C/U' 'Church of Uganda', and so on,
    case-insensitively and only as whole words. Null gives ''.
    """
    s = F.coalesce(camel_case(c), F.lit(""))
    for abbrev, full in config.SCHOOL_NAME_RULES:
        pattern = rf"(?i)(?<!{_WORD_CHAR}){_regex_quote(abbrev)}(?!{_WORD_CHAR})"
        s = F.regexp_replace(s, pattern, full)
    return collapse_ws(s)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def normalize_facility_name(c: Column | str) -> Column:
    """Facility name normalised for keys: no quotes or punctuation, some words spelled out.

    Deletes quotes, '.', ',', ';' and brackets, turns '&' into 'and' and long
    dashes into '-', expands 'Sch ', 'Prim ', 'Sec ', 'Jr ', 'Sr ' (case
    matters, so a final 'Sch' stays), and collapses white space. Null gives
    'unknown'.
    """
    s = F.translate(strip_ws(c), config.NAME_DASHES + config.NAME_DELETED_CHARS, "-" * len(config.NAME_DASHES))
    s = F.replace(s, F.lit("&"), F.lit("and"))
    for old, new in config.NAME_EXPANSIONS:
        s = F.replace(s, F.lit(old), F.lit(new))
    return F.coalesce(collapse_ws(s), F.lit("unknown"))


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, built from Unicode decomposition."""
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[0]
        if base != ch and "a" <= base.lower() <= "z":
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()
# Letters without a decomposition that still have a usual Latin spelling.
_LIGATURES = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("đ", "d"), ("ł", "l"), ("þ", "th"), ("ð", "d"))


def slug(c: Column | str, separator: str = "-") -> Column:
    """Lower-case ASCII key: accents dropped, other runs become one separator, ends trimmed."""
    s = F.translate(F.lower(_col(c)), _ACCENTED, _BASE)
    for old, new in _LIGATURES:
        s = F.replace(s, F.lit(old), F.lit(new))
    s = F.regexp_replace(s, r"[^a-z0-9]+", separator)
    sep = _regex_quote(separator)
    return F.regexp_replace(s, rf"^{sep}+|{sep}+$", "")


def facility_id(name: Column | str, subcounty: Column | str, normalize: bool = True) -> Column:
    """Stable facility key: slug(normalised name) + '_' + slug(subcounty).

    A null subcounty gives 'unknown'. With `normalize=False` the name is
    slugged as given and a null part stays empty, the form used when a stored
    registry is re-keyed.
    """
    if normalize:
        name_part = slug(normalize_facility_name(name))
        sub_part = F.coalesce(slug(subcounty), F.lit("unknown"))
    else:
        name_part = F.coalesce(slug(name), F.lit(""))
        sub_part = F.coalesce(slug(subcounty), F.lit(""))
    return F.concat(name_part, F.lit("_"), sub_part)


def node_id(level: str, path: list[Column]) -> Column:
    """Node ID from its path of names: level prefix, then slugs joined by '-'."""
    return F.concat(F.lit(config.LEVEL_ID_PREFIX[level]), F.concat_ws("-", *[slug(p) for p in path]))


def is_missing(c: Column | str) -> Column:
    """True for null, '' or 'nan' in any case, after trimming."""
    return F.coalesce(F.lower(strip_ws(c)).isin("", "nan"), F.lit(True))


def location_type(c: Column | str) -> Column:
    """Place type from the first type word found in the upper-cased name, else 'generic'."""
    u = F.upper(_col(c))
    out = None
    for kind, words in config.LOCATION_TYPE_WORDS:
        cond = None
        for w in words:
            cond = u.contains(w) if cond is None else (cond | u.contains(w))
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out.otherwise(F.lit("generic"))


def base_abbreviation(c: Column | str) -> Column:
    """Base abbreviation of a place name.

    Type words are dropped (if nothing is left, only 'COUNCIL' and 'COUNTY'
    are); one word left gives its first two characters, several give the
    initials of the first two; then 'T', 'S' or 'W' is added for a town
    council, subcounty or ward.
    """
    ws = words(F.upper(c))
    core = F.filter(ws, lambda w: ~w.isin(list(config.ABBREVIATION_STOP_WORDS)))
    core = F.when(F.size(core) > 0, core).otherwise(F.filter(ws, lambda w: ~w.isin("COUNCIL", "COUNTY")))
    abbrev = F.when(F.size(core) == 1, F.substring(F.element_at(core, 1), 1, 2)).otherwise(
        F.substring(F.array_join(F.transform(core, lambda w: F.substring(w, 1, 1)), ""), 1, 2)
    )
    kind = location_type(c)
    suffix = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in config.LOCATION_TYPE_SUFFIX.items() for x in (F.lit(k), F.lit(v))]), kind),
        F.lit(""),
    )
    return F.concat(abbrev, suffix)
