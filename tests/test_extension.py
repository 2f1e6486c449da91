from builders import allocation, frames, inventory

from supplysentry.operators.extension import shelf_life_extension_check


def test_extension_needs_all_three_kinds_of_evidence(spark):
    a, i, _ = frames(spark, [allocation("L1", order="DO-1"), allocation("L1", order="DO-2"), allocation("L2", order="DO-1")],
                     [inventory("L1", "2025-11-30"), inventory("L1", "2025-11-30"), inventory("L2", "2025-11-15"), inventory("L3", "2025-11-30")])
    orders = spark.createDataFrame([("DO-1", "S1"), ("DO-2", "S2")], "order_number string, site_id string")
    enrollment = spark.createDataFrame([("S1", "Norway"), ("S2", "Chile")], "site string, country string")
    lanes = spark.createDataFrame([("NOR-AIR", "5 days", "Norway"), ("CHL-AIR", "5 days", "Chile")], "ip_helper string, ip_timeline string, country_name string")
    evaluations = spark.createDataFrame([("REV-1", "CT-1", "Capsule", "2025-01-01", "Failed"), ("REV-2", "CT-1", "Capsule", "2025-06-01", "Passed"),
                                         ("REV-3", "CT-1", "Capsule", "2025-10-01", "Pending"), ("REV-4", "CT-1", "Capsule", "2025-12-01", "Failed")],
                                        "evaluation_number string, trial_alias string, material_description string, evaluation_date string, outcome string")
    submissions = spark.createDataFrame([("SUB-1", "CT-1", "Norway", "Shelf-Life Extension", "Approved", "2025-01-01", "2025-02-01"), ("SUB-2", "CT-1", "Norway", "Shelf-Life Extension", "Submitted", "2025-05-01", None),
                                         ("SUB-3", "CT-1", "Chile", "CTA", "Approved", "2025-01-01", "2025-02-01"),
                                         ("SUB-4", "CT-1", "Chile", "Shelf-Life Extension", "Approved", "2025-12-01", "2025-12-02")],
                                        "submission_number string, trial_alias string, country_name string, submission_type string, submission_status string, submitted_date string, approved_date string")
    found = shelf_life_extension_check(a, i, orders, enrollment, lanes, evaluations, submissions, "2025-11-13T08:00:00").collect()
    got = {(r.batch_lot, r.country): (r.evaluation_number, r.submission_number, r.extendable) for r in found}
    assert len(found) == 4 and {r.pending_evaluation for r in found} == {"REV-3"}
    assert got == {("L1", "Norway"): ("REV-2", "SUB-1", True), ("L1", "Chile"): ("REV-2", None, False), ("L2", "Norway"): ("REV-2", "SUB-1", False),
                   ("L3", None): ("REV-2", None, False)}
    missing = {(r.batch_lot, r.country): r.missing for r in found}
    assert missing["L1", "Norway"] == [] and missing["L1", "Chile"] == ["submission"] and missing["L3", None] == ["destination", "submission", "lane"]
