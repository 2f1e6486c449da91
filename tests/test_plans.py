"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""

import pytest
from conftest import data_dir

from supplysentry.plans import expiry, history, report, shortfall


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [expiry.expiry_alerts, shortfall.shortfall_predictions, report.alerts_union, history.daily_alert_history],
    ids=lambda j: j.__name__,
)
def test_no_python_udf_or_cartesian(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_open_status_filter_and_columns_reach_the_scan(spark):
    text = plan_text(expiry.expiry_alerts(spark, data_dir("sf0.001")))
    assert "In(order_status, [Created,In Progress,Released])" in text
    schemas = [part.split("\n")[0] for part in text.split("ReadSchema: ")[1:]]
    allocation_scan = [s for s in schemas if "material_component_batch" in s]
    assert allocation_scan and all("allocated_qty" not in s for s in allocation_scan)
    inventory_scan = [s for s in schemas if "lot_number" in s]
    assert inventory_scan and all("package_status" not in s and "wh_lpn_number" not in s for s in inventory_scan)
