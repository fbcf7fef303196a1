from estate_audit.plans.quality import evidence_validation
from estate_audit.schemas import EVIDENCE
from estate_audit.storage.tables import read_table
from tests.support import observed, rows, write_exports


def test_each_record_is_written_intact_to_either_clean_or_quarantine_table(
    spark, tmp_path
):
    valid_record = observed(
        "vm", "db", "a", "nan", record_no=1, detected_usages=5, last_usage_date=""
    )
    fields = {"record_no": 2, "note": "kept", "last_usage_date": "2025-02-30"}
    invalid_record = observed("\xa0", "db", "a", "used ", **fields)
    export_dir = write_exports(
        tmp_path, usage_evidence=[valid_record, invalid_record] * 2
    )
    failed_rules = ["no_device", "unknown_result", "bad_date"]
    assert rows(evidence_validation(spark, export_dir, export_dir)) == [
        (2, rule) for rule in sorted(failed_rules)
    ]

    clean_df = read_table(spark, f"{export_dir}/clean_evidence")
    quarantine_df = read_table(spark, f"{export_dir}/quarantined_evidence")
    assert clean_df.columns == list(EVIDENCE.columns) == quarantine_df.columns[:-1]
    assert rows(clean_df, "record_no") == [(1,)]
    assert rows(quarantine_df, "record_no", "note", "rules") == [
        (2, "kept", failed_rules)
    ]
