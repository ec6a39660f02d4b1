"""Text helpers over free-form client fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def platform_of(user_agent) -> Column:
    """Text strictly between the first '(' and the next ')' after it.

    NULL when the agent is NULL or has no such pair.
    """
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    open_at = F.instr(ua, "(")
    rest = F.substring(ua, open_at + 1, F.lit(1 << 30))
    close_at = F.instr(rest, ")")
    return F.when((open_at > 0) & (close_at > 0),
                  F.substring(rest, F.lit(1), close_at - 1))


def _normalize_text(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@pandas_udf(StringType())
def _normalized(titles: pd.Series) -> pd.Series:
    return titles.map(_normalize_text, na_action="ignore")


def normalized_title(title) -> Column:
    """Title after Unicode NFC normalization, trimming white space and lower-casing.

    Spark has no built-in Unicode normalization, so this one step runs as an
    Arrow-batched pandas UDF; callers apply it to distinct titles only.
    """
    t = F.col(title) if isinstance(title, str) else title
    return _normalized(t)
