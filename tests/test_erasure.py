"""Personal data of deleted customers goes from every stored file; everything else stays."""

from pyspark.sql import functions as F

from silvertide import specs
from silvertide.context import RunContext, utc
from silvertide.operators.governance import pii_tags
from silvertide.plans import replay
from silvertide.plans.erasure import erase_everywhere, forgotten
from silvertide.plans.history import run_snapshot
from silvertide.sources.bronze import read_landed


def test_erasure_reaches_every_layer(spark, sf_small, lake):
    landed = {s.name: read_landed(spark, sf_small, s) for s in specs.HISTORY_SPECS}
    latest = {}
    for r in landed["customers"].select("CUSTOMER_ID", "_FIVETRAN_SYNCED", "_FIVETRAN_DELETED").collect():
        latest[r.CUSTOMER_ID] = max(latest.get(r.CUSTOMER_ID, r[1:]), r[1:])
    gone = {c for c, (_, deleted) in latest.items() if deleted}
    assert gone and {r.CUSTOMER_ID for r in forgotten(landed["customers"]).collect()} == gone

    stored = replay.store_personal_tables(spark, sf_small, lake)
    before = {name: lake.read(schema, table) for name, schema, table, _ in stored}
    expected, wanted = {}, {}
    for name, _, _, spec in stored:
        rows = [r.asDict() for r in before[name].collect()]
        for c in spec.pii:
            held = [r["CUSTOMER_ID"] in gone for r in rows if r[c] is not None]
            expected[name, c] = (sum(held), len(held) - sum(held))
        wanted[name] = sorted(str({c: None if c in spec.pii and r["CUSTOMER_ID"] in gone else v for c, v in r.items()}) for r in rows)
    people = forgotten(landed["customers"])
    report = erase_everywhere(lake, stored, people, "first")
    assert {(r.table_name, r.column_name): (r.erased_values, r.kept_values) for r in report.collect()} == expected
    assert sum(erased for erased, _ in expected.values()) > 0

    for name, schema, table, spec in stored:
        after = lake.read(schema, table)
        assert sorted(str(r.asDict()) for r in after.select(before[name].columns).collect()) == wanted[name]
        assert pii_tags(after) == dict(spec.pii)
        for part in ("rows", "changes"):
            kept = lake.rows(schema, table, part)
            if kept is not None:
                assert kept.filter(F.col("CUSTOMER_ID").isin(*gone)).filter(" or ".join(f"{c} is not null" for c in spec.pii)).count() == 0
    again = erase_everywhere(lake, stored, people, "second")
    assert again.agg(F.sum("erased_values")).first()[0] == 0

    spec = specs.CUSTOMERS
    bronze = lake.read("BRONZE_CRM", "customers").select(*landed["customers"].columns)
    later = run_snapshot(lake, bronze, spec, RunContext(utc(2024, 7, 2), "later"))
    assert later.filter(F.col("CUSTOMER_ID").isin(*gone) & F.col("EMAIL").isNotNull()).count() == 0
