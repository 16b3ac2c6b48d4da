"""Dates count only when nothing stands before or after them."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.functions.dates import feed_date, iso_date, require_iso_date

DAY = dt.date(2024, 2, 29)


@pytest.mark.parametrize(("text", "plain", "feed"), [
    ("2024-02-29", DAY, DAY), ("2024-02-29\n", None, None), ("\n2024-02-29", None, None), ("2023-02-29", None, None),
    ("2024-02-29T00:00:00.000Z", None, DAY), ("2024-02-29T00:00:00.000Z\n", None, None), ("02/29/2024", None, None),
    ("", None, None), (None, None, None),
])
def test_exact_dates(spark, text, plain, feed):
    df = spark.createDataFrame([(text,)], "d string")
    assert tuple(df.select(iso_date("d"), feed_date("d")).first()) == (plain, feed)
    if text is None or plain:
        assert df.where(require_iso_date("d")).count() == 1
    else:
        with pytest.raises(Exception, match="not a date"):
            df.where(require_iso_date("d")).collect()
