from silvertide import specs
from silvertide.context import RunContext
from silvertide.plans.repair import repair
from silvertide.plans.staging import run_staging
from tests.conftest import day, rows_df

LATER = RunContext(day(20), "repair")


def product(key, on, name="a", deleted=False):
    return {"INVENTORY_ITEM_ID": key, "ITEM_NAME": name, "_FIVETRAN_SYNCED": day(on), "_FIVETRAN_DELETED": deleted}


def survey(key, on, score, deleted=False):
    return {"SURVEY_ID": key, "NPS_SCORE": score, "_FIVETRAN_SYNCED": day(on), "_FIVETRAN_DELETED": deleted}


def load(spark, lake, spec, batches):
    """Two runs over what had landed by then; returns everything landed, later rows too."""
    landed = rows_df(spark, spec, [row for batch in batches for row in batch])
    for number, clock in enumerate((5, 10), 1):
        run_staging(lake, landed, spec, RunContext(day(clock), f"run-{number}"))
    return landed


def state(lake, spec, column):
    rows = lake.read(spec.silver_schema, spec.model).collect()
    return sorted((str(r[spec.keys[0]]), r[column], r._silver_load_timestamp.day) for r in rows)


def test_only_wrong_keys_are_mended_and_nothing_is_left_to_mend(spark, lake):
    products = load(spark, lake, specs.PRODUCTS, [
        [product(1, 2), product(2, 2), product(None, 2, "first"), product(5, 2, "old")],
        [product(2, 8, deleted=True), product(None, 8, "second")],
        [product(4, 12), product(5, 12, "new")]])  # landed after the last run
    surveys = load(spark, lake, specs.SURVEYS, [[survey(1, 2, 5), survey(2, 3, 6), survey(3, 3, 7)], [survey(2, 9, 6, True)], []])
    bronze, tables = {"products": products, "surveys": surveys}, (specs.PRODUCTS, specs.SURVEYS)
    untouched = lake.manifest(lake.latest("SILVER_CRM", specs.SURVEYS.model))["partitions"]["2024-01-02"]
    found = repair(lake, bronze, tables, LATER)
    assert {tuple(r) for r in found.collect()} == {
        ("stg_products", "2", 1, 0), ("stg_products", None, 2, 1), ("stg_products", "4", 0, 1), ("stg_surveys", "2", 1, 0)}
    assert state(lake, specs.PRODUCTS, "ITEM_NAME") == [("1", "a", 5), ("4", "a", 20), ("5", "new", 5), ("None", "second", 5)]
    assert state(lake, specs.SURVEYS, "NPS_SCORE") == [("1", 5, 5), ("3", 7, 5)]
    assert lake.manifest(lake.latest("SILVER_CRM", specs.SURVEYS.model))["partitions"]["2024-01-02"] == untouched
    versions = [lake.latest(s.silver_schema, s.model) for s in tables]
    assert repair(lake, bronze, tables, LATER.with_(run_id="again")).count() == 0
    assert versions == [lake.latest(s.silver_schema, s.model) for s in tables]
