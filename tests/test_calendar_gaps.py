import datetime as dt

from fixtures import golden_tables
from lapse.plans import features as fp


def test_gaps_tell_empty_dates_from_dates_never_built(spark, scratch):
    raw, _, lines = golden_tables(spark)
    tables = ("general_features", "points_features")

    def gaps(start="2024-03-30", stop="2024-04-04"):
        return {(r["table_name"], r["as_of"].day): r["status"]
                for r in fp.calendar_gaps(spark, scratch, dt.date.fromisoformat(start), dt.date.fromisoformat(stop), tables).collect()}

    assert set(gaps().values()) == {"never_built"} and len(gaps()) == 12
    fp.backfill(spark, "", scratch, "2024-03-31", "2024-04-03", tables[:1], raw=raw, lines=lines)
    got = gaps()  # the first transaction is on 1 April, so its first snapshot is on the 2nd
    assert {k: v for k, v in got.items() if k[0] == tables[0]} == {
        (tables[0], 30): "never_built", (tables[0], 31): "empty", (tables[0], 1): "empty", (tables[0], 4): "never_built"}
    assert sum(k[0] == tables[1] for k in got) == 6
    assert gaps("2024-04-04", "2024-04-01") == {}
