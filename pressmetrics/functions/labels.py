"""Parsing of the raw labels typed by the sending offices.

Every function returns a Column built from Spark's built-in expressions, so the
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations recognised at the start of a month label, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Fixed conversion rates to INR, applied to every year alike.
INR_RATES = {"EUR": Decimal("103.29"), "USD": Decimal("88.17")}

# Currency labels accepted as valid when ad rows are validated.
KNOWN_CURRENCIES = ["INR", "RUPEES", "USD", "EUR"]


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: "Column | str") -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def clean_id(c: "Column | str") -> Column:
    """Trimmed, upper-cased identifier; empty becomes NULL."""
    return clean_text(F.upper(_col(c)))


def is_blank(c: "Column | str") -> Column:
    """NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def month_start(c: "Column | str") -> Column:
    """First day of the month named by a raw month label, or NULL.

    ``Mar-21``, ``mar-21`` and ``March-2021`` name a month by its first three
    letters and a two-digit year of the 2000s taken from the label's last two
    characters; ``2021/03`` and ``2021/3`` give the year and month directly.
    Anything else (``2021-03``, ``2021/13``, ``n/a``, empty) gives NULL.
    """
    t = F.trim(_col(c))
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month_of_name = F.array_position(names, F.lower(F.substring(t, 1, 3))).cast("int")
    yy = F.substring(t, -2, 2)
    by_name = F.when(
        (month_of_name > 0) & (F.length(t) >= 2) & yy.rlike("^[0-9]{2}$"),
        F.make_date(F.lit(2000) + yy.try_cast("int"), month_of_name, F.lit(1)),
    )
    year, month = F.substring(t, 1, 4).try_cast("int"), F.substring(t, 6, 2).try_cast("int")
    by_slash = F.when(
        t.rlike("^[0-9]{4}/[0-9]{1,2}$") & month.between(1, 12),
        F.make_date(year, month, F.lit(1)),
    )
    return F.coalesce(by_name, by_slash)



def launch_month_start(c: "Column | str") -> Column:
    """First day of a pilot's launch month, or NULL.

    ``2021-06`` and ``2021-6`` give the year and month directly; labels the
    sales month rule reads (``Jun-21``, ``2021/06``) are read by it.  Quarter
    labels such as ``Q3 2021`` name no single month and, like empty labels,
    give NULL.
    """
    t = F.trim(_col(c))
    dash = r"^([0-9]{4})-([0-9]{1,2})$"
    year = F.regexp_extract(t, dash, 1).try_cast("int")
    month = F.regexp_extract(t, dash, 2).try_cast("int")
    by_dash = F.when(t.rlike(dash) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.coalesce(by_dash, month_start(t))

def quarter_year(c: "Column | str") -> Column:
    """Year of a quarter label: four digits starting at the first ``20``.

    ``2021-Q1``, ``Q1-2021`` and ``Qtr 1 2021`` give 2021; ``FY21 Q1``,
    ``1999-Q1``, empty and NULL give NULL.
    """
    c = _col(c)
    pos = F.locate("20", c)
    four = F.substring(c, pos, F.lit(4))
    return F.when((pos > 0) & four.rlike("^[0-9]{4}$"), four.try_cast("int"))


def quarter_number(c: "Column | str") -> Column:
    """The digit 1-4 right after ``Q`` or ``Qtr `` in any case, else NULL."""
    digit = F.regexp_extract(_col(c), r"(?i)q(?:tr )?([1-4])", 1)
    return F.when(digit != "", digit.cast("int"))


def inr_amount(amount: "Column | str", currency: "Column | str",
               rates: dict[str, Decimal] | None = None) -> Column:
    """Amount converted to INR as decimal(20,2).

    Each listed currency (trimmed, upper-cased) is multiplied by its rate and
    rounded to whole units, half away from zero, in decimal arithmetic.  Any
    other or NULL currency keeps the amount unchanged.
    """
    amount = _col(amount)
    code = F.upper(F.trim(_col(currency)))
    converted = None
    for name, rate in (rates or INR_RATES).items():
        value = F.round(amount * F.lit(Decimal(rate)), 0)
        converted = (F.when(code == name, value) if converted is None
                     else converted.when(code == name, value))
    if converted is None:
        return amount.cast("decimal(20,2)")
    return converted.otherwise(amount).cast("decimal(20,2)")
