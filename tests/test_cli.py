import json

from silvertide.__main__ import main


def test_stage_and_freshness(spark, sf_small, capsys, tmp_path):
    spark.conf.set("silvertide.lake.root", str(tmp_path))
    try:
        assert main(["stage", "order_headers", "--root", sf_small, "--as-of", "2024-07-01T00:00:00Z",
                     "--run-id", "r1"], spark) == 0
        out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
        assert out["table"] == "SILVER_ERP.stg_erp__oe_order_headers_all" and out["rows"] > 0
        assert main(["stage", "order_headers", "--root", sf_small, "--as-of", "2024-07-01T00:00:00Z",
                     "--run-id", "r1"], spark) == 0
        assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["skipped"] is True
        assert main(["freshness", "--root", sf_small, "--as-of", "2024-07-01T00:00:00Z"], spark) == 0
        lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
        assert len(lines) == 12 and {x["status"] for x in lines} <= {"pass", "warn", "error"}
    finally:
        spark.conf.unset("silvertide.lake.root")


def test_refresh_command(spark, sf_small, capsys, tmp_path):
    spark.conf.set("silvertide.lake.root", str(tmp_path))
    try:
        assert main(["refresh", "--root", sf_small, "--as-of", "2024-07-01T00:00:00Z", "--run-id", "r1"], spark) == 1  # landed lines name orders that do not exist
        rows = {json.loads(x)["table_name"] for x in capsys.readouterr().out.strip().splitlines()}
        assert {"stg_order_headers", "stg_campaigns", "snp_customers", "snp_addresses"} <= rows
        assert spark.read.parquet(f"{tmp_path}/silver_audit/dq_results_all/*").filter("status = 'fail'").count()
    finally:
        spark.conf.unset("silvertide.lake.root")
