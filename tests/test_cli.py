"""Test that every job runs from the CLI and writes its output to the requested location."""

from pathlib import Path

import pytest

from lotloom import cli
from lotloom.plans.replicas.sql import CURRENT_LABELS
from tests.comparing import connect, running_ahead
from tests.plans.samples import mes

_MES_ARGS = "--url http://mes.invalid --sender {folder}/sender.json"
_STORAGE_ARGS = "--tables {tables} --store {folder}"

# Maps semicolon-separated commands, run in order, to a glob for the output files that must contain rows.
OUTPUT_GLOBS_BY_COMMAND = {
    f"stock-sync {_STORAGE_ARGS} {_MES_ARGS} --since 2024-02-01": "outcome_log/*/*.parquet",
    f"stock-replay {_STORAGE_ARGS} {_MES_ARGS} --orders {{folder}}/orders.txt "
    "--rate 5000 --tries 2 --pause 0.001 --break-after 9": "stock_outbox/answers/*/*.parquet",
    f"stock-backlog --store {{folder}} {_MES_ARGS} --commands {{tables}}/mes_calls.parquet "
    "--rate 5000 --pause 0": "backlog_outbox/answers/*/*.parquet",
    f"confirm {_STORAGE_ARGS} --at 2024-02-29 --parameters {{folder}}/parameters.parquet": "confirmation_control/*/*.parquet",
    f"repost {_STORAGE_ARGS} --orders {{folder}}/orders.txt": "posting_ledger/*/*.parquet",
    f"close-day {_STORAGE_ARGS} --at 2024-02-29; close-month {_STORAGE_ARGS} --at 2024-02-29": "closing_items/*month*/*.parquet",
    f"close-catch-up {_STORAGE_ARGS}; close-listed {_STORAGE_ARGS} --orders {{folder}}/orders.txt": "closings/*listed*/*.parquet",
    f"check-quantities {_STORAGE_ARGS}": "alerts/*/*.parquet",
    f"sync-replica holds {_STORAGE_ARGS} --changes {{tables}}/hold_log.parquet": "holds_replica/*/*.parquet",
    f"sync-replica labels {_STORAGE_ARGS} --changes {{tables}}/label_log.parquet; "
    "list-superseded --store {folder}": "reports/superseded_files/*/*/*.csv",
    "drain-log holds --tables {folder} --store {folder}": "holds_replica/*/*.parquet",
    "repair-labels --tables {folder} --store {folder}": "labels_replica/*/*.parquet",
    f"import-table time_settings {_STORAGE_ARGS} --by mmr --slices 4": "imported_time_settings/*/*.parquet",
    f"bucket-receipts {_STORAGE_ARGS} --buckets 4": "packed_receipts/*/lines/*.parquet",
    "drain-sensor-tables --tables {folder} --store {folder}": "sensor_archive/drained/*/*/*/feed=liq/*/*.csv",
    f"load-interfaces {_STORAGE_ARGS} --at 2024-02-29 --target {{folder}}/erp": "erp/CLOSING_ITEM/*/*.parquet",
    f"archive-sensors {_STORAGE_ARGS}; compact-sensors --store {{folder}}": "reports/sensor_archive_folders/*/*/*.csv",
    f"standard-times {_STORAGE_ARGS}": "reports/standard_times/*/*/*.csv",
    "export-yield --tables {tables} --outbox {folder}/out --at 2024-02-29; "
    "deliver-yield --store {folder} --outbox {folder}/out --to {folder}/customer": "customer/Yield20240229.csv",
    f"archive-sensors {_STORAGE_ARGS}; load-sensors --store {{folder}}; "
    "compact-sensors --store {folder}": "sensor_readings/*/day=2024-02-25/*.parquet",
    f"stream-replica labels {_STORAGE_ARGS}": "labels_latest_changes/*/*.parquet",
    f"stream-stock-feed {_STORAGE_ARGS} --since 2024-02-01": "stock_feed_boxes/*/*.parquet",
    f"stream-stock-sync {_STORAGE_ARGS} {_MES_ARGS} --since 2024-02-01": "outcome_log/*/*.parquet",
    f"stream-boxes {_STORAGE_ARGS}": "received_boxes/*/*.parquet",
    f"stream-settlement {_STORAGE_ARGS}": "posting_ledger/*/*.parquet",
    f"stream-completion {_STORAGE_ARGS}": "order_completion/*/*.parquet",
    f"stream-call-health {_STORAGE_ARGS}": "call_health/*/*.parquet",
    f"stream-sensor-hours {_STORAGE_ARGS}": "sensor_hours/*/*.parquet",
    "report extracts.orders.order_book --tables {tables} --out {folder}/book": "book/*.parquet",
}


@pytest.fixture(scope="module")
def finished_scripts(request, spark, small_dir, tmp_path_factory):
    work_dirs = {
        script: tmp_path_factory.mktemp("job") for script in OUTPUT_GLOBS_BY_COMMAND
    }

    def run_script(script):
        work_dir = work_dirs[script]
        conn = connect(small_dir)
        conn.sql("SELECT order_no FROM work_orders").write_csv(
            f"{work_dir}/orders.txt", header=False
        )
        conn.sql("SELECT 'ERP_CLIENT' AS name, '500' AS value").write_parquet(
            f"{work_dir}/parameters.parquet"
        )
        conn.table("hold_log").write_parquet(f"{work_dir}/hold_log.parquet")
        conn.sql(CURRENT_LABELS).write_parquet(f"{work_dir}/labels.parquet")
        conn.sql("FROM sensor_readings WHERE feed = 'liq'").write_parquet(
            f"{work_dir}/liq_buffer.parquet"
        )
        Path(work_dir, "sender.json").write_text('{"computer": "test"}')
        for command in script.split(";"):
            argv = [
                token.format(tables=small_dir, folder=work_dir)
                for token in command.split()
            ]
            cli.run_job(spark, cli.parse_arguments(argv))
        assert conn.sql(
            f"FROM '{work_dir}/{OUTPUT_GLOBS_BY_COMMAND[script]}'"
        ).fetchall()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "HttpTransport", lambda url: mes())
        with running_ahead(request, run_script) as futures:
            yield futures


@pytest.mark.parametrize(
    "script", OUTPUT_GLOBS_BY_COMMAND, ids=lambda script: script.split()[0]
)
def test_script_writes_output(request, finished_scripts, script):
    finished_scripts[request.node.nodeid].result()


def test_error_names_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["close-day", "--tables", "somewhere"])
    assert "--store" in capsys.readouterr().err
