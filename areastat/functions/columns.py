"""Scalar column functions.

Every function takes and returns a ``Column`` built from Spark's own
functions, so expressions stay in whole-stage generated code and no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c: ColumnOrName) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def json_label(c: ColumnOrName, member: str = "name") -> Column:
    """Text of one member of a JSON object held as text.

    A JSON string gives its text, any other JSON value its JSON text (5 gives
    '5'); an absent member, JSON null or unparsable text gives NULL.
    """
    return F.get_json_object(_col(c), f"$.{member}")


def extract_year(label: ColumnOrName) -> Column:
    """The first four consecutive ASCII digits of a period label as an int.

    '2020年度' gives 2020 and '2015-2020' gives 2015; era labels such as
    '令和2年' and full-width digits give NULL.
    """
    return F.regexp_extract(_col(label), "([0-9]{4})", 1).try_cast("int")  # '' without a match, which gives NULL


#: The year before the first one of each Japanese era.
ERAS = {"明治": 1867, "大正": 1911, "昭和": 1925, "平成": 1988, "令和": 2018}


def period_year(label: ColumnOrName) -> Column:
    """The western year of a period label.

    Full-width digits count as digits. The first four digits in a row are the year;
    failing that, the first era name with a number (or 元, the first year) behind it:
    '令和2年' gives 2020 and '平成元年' 1989. Other labels give NULL.
    """
    plain = F.translate(_col(label), "０１２３４５６７８９", "0123456789")
    era = f"({'|'.join(ERAS)})([0-9]+|元)"
    number = F.regexp_extract(plain, era, 2)
    before = F.coalesce(*[F.when(F.regexp_extract(plain, era, 1) == name, year) for name, year in ERAS.items()])
    return F.coalesce(extract_year(plain), before + F.when(number == "元", 1).otherwise(number.try_cast("int")))


# An ASCII decimal number: optional sign, digits that may hold single
# underscores between digits, optional fraction and exponent; surrounding
# white space is ignored.
_DIGITS = "[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    r"^\s*([+-]?(?:" + _DIGITS + r"(?:\." + "(?:" + _DIGITS + ")?)?|\\." + _DIGITS + ")"
    r"(?:[eE][+-]?" + _DIGITS + r")?)\s*$")


def safe_number(c: ColumnOrName) -> Column:
    """Reported value text as a double, NULL for anything that is not a number.

    Markers ('-', '***', 'X', ''), thousands separators ('1,234'), type
    suffixes ('1d') and full-width digits give NULL; ' 12 ', '1e3' and
    '1_000' read as numbers.
    """
    number = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)  # '' without a match, which gives NULL
    return F.replace(number, F.lit("_"), F.lit("")).try_cast("double")


def breadcrumb(*levels: ColumnOrName, sep: str = " > ") -> Column:
    """Non-NULL, non-empty levels joined in order; '' when none remain."""
    parts = F.array(*[_col(c) for c in levels])
    return F.concat_ws(sep, F.filter(parts, lambda x: x.isNotNull() & (x != "")))


def title_fallback(title: ColumnOrName, text: ColumnOrName, name: ColumnOrName) -> Column:
    """The plain title unless NULL or '', else the structured title text (even
    if ''), else the table name."""
    return F.coalesce(nullif_empty(title), _col(text), _col(name))


def prefer_catalog(catalog: ColumnOrName, own: ColumnOrName) -> Column:
    """The catalog's value unless it is NULL; '' counts as a value and wins."""
    return F.coalesce(_col(catalog), _col(own))


def one_or_many(json_text: ColumnOrName) -> Column:
    """JSON text of an array; a lone object becomes a one-element array."""
    c = _col(json_text)
    return F.when(F.ltrim(c).startswith("{"), F.concat(F.lit("["), c, F.lit("]"))).otherwise(c)


def attribute_default(attributes: ColumnOrName, key: str) -> Column:
    """An optional attribute of a parsed JSON object held as a map.

    Absent gives '', explicit JSON null gives NULL, anything else its text.
    """
    m = _col(attributes)
    return F.when(F.map_contains_key(m, F.lit(key)), F.try_element_at(m, F.lit(key))).otherwise(
        F.lit(""))


def valid_iso_date(c: ColumnOrName) -> Column:
    """A 'yyyy-mm-dd' text as a date; NULL when it does not read as one."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


_XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def _xml_unescape(c: Column) -> Column:
    out = c
    for entity, char in _XML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.when(c.contains("&"), out).otherwise(c)


def xml_text(xml: ColumnOrName, element: str) -> Column:
    """Text of the first element with this local name, namespace ignored.

    Empty (``<a:X/>``, ``<a:X></a:X>``) and absent elements give NULL.
    """
    pattern = "<(?:[A-Za-z_][\\w.-]*:)?" + element + "(?:\\s[^>]*)?>([^<]*)</"
    return nullif_empty(_xml_unescape(F.regexp_extract(_col(xml), pattern, 1)))
