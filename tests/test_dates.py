"""Dates of month/day/year texts."""

import datetime

from pyspark.sql import functions as F

from tally.operators.calendar import with_date, with_weekday


def test_texts_are_read_once_for_filters_and_columns(spark, capsys):
    df = spark.createDataFrame([("1/2/2015",), ("13/1/2015",), (" 2/30/2015 x",), ("soon",), ("",), (None,)], "date_text string")
    labelled = with_weekday(df).where("weekday_num > 0").groupBy("weekday").count()
    dated = with_date(df).where(F.col("day") > "2014-01-01").groupBy("day").count()
    for result in (labelled, dated):
        result.explain()
        assert capsys.readouterr().out.count("regexp_extract") == 1
    days = [datetime.date(2015, 1, 2), datetime.date(2016, 1, 1), datetime.date(2015, 3, 2), None, None, None]
    assert [r.day for r in with_date(df).collect()] == days
