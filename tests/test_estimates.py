"""Validate sketches and samples against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from estate_audit.analysis import patterns, volumes
from estate_audit.functions.text import fold
from estate_audit.models import host_cores, unscanned_risk, verify_results
from estate_audit.plans import predictions, usage
from estate_audit.reports.estate import Estate
from estate_audit.sql_definitions import complete
from estate_audit.storage.tables import read_table
from tests.awkward_estate import generate_edge_case_estate
from tests.support import (
    at,
    make_exports,
    host,
    installed,
    observed,
    query,
    rows,
    write_exports,
)


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def folder(request, medium_estate, tmp_path_factory):
    if request.param == "realistic":
        return medium_estate
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_estate(seed=3)
    )


def run_exact_query(folder, statement):
    return query(folder, complete(statement))[1]


def test_stored_sketches_estimate_distinct_counts_for_any_period(
    spark, folder, tmp_path
):
    estimates = rows(usage.approx_option_reach(spark, folder, str(tmp_path)))
    sketches_df = read_table(spark, f"{tmp_path}/monthly_reach_sketches")
    first_half = expr("if(month < '2025-07', 'early', NULL)")
    estimates += rows(volumes.estimate_distinct_counts(sketches_df, first_half))
    estimates.sort()
    exact_counts = run_exact_query(
        folder,
        """SELECT option_key, period,
            count(DISTINCT (device_key, db_key)), count(DISTINCT device_key)
        FROM (SELECT *, strftime(utc(collected_at), '%Y-%m') AS month,
                     unnest([month, 'all', if(month < '2025-07', 'early', NULL)]) AS period
              FROM keyed_evidence)
        WHERE priority = 4 AND '' NOT IN (device_key, db_key, option_key, period)
        GROUP BY ALL ORDER BY ALL""",
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimate, exact in zip(estimates, exact_counts):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    actual = rows(usage.approx_usage_quantiles(spark, folder))
    groups = run_exact_query(
        folder,
        """SELECT option_key, symbol_of(priority), list(detected_usages ORDER BY detected_usages)
        FROM (SELECT DISTINCT * FROM keyed_evidence)
        WHERE priority > 0 AND option_key <> '' AND detected_usages >= 0
        GROUP BY ALL ORDER BY ALL""",
    )
    assert [row[:3] for row in actual] == [
        (*group, len(values)) for *group, values in groups
    ]
    for (*_, p50, p90, p99, max_value), (*_, values) in zip(actual, groups):
        assert p50 <= p90 <= p99 <= max_value == values[-1]
        for quantile, value in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values) + 1
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values) - 1


def test_heavy_hitter_devices_exceed_frequency_threshold(spark, folder):
    counts = run_exact_query(
        folder,
        "SELECT device_key, count(*) FROM keyed_evidence WHERE device_key <> '' GROUP BY 1",
    )
    total = sum(count for _, count in counts)
    expected = sorted(
        (device, count, total) for device, count in counts if count > total / 1000
    )
    assert rows(usage.approx_heavy_devices(spark, folder)) == expected


def test_review_sample_covers_all_strata_and_is_deterministic(spark, folder):
    sample = rows(usage.evidence_review_sample(spark, folder))
    findings = run_exact_query(
        folder,
        """SELECT option_key, symbol, device_key, db_key, record_no
        FROM best_evidence WHERE priority > 0""",
    )
    stratum_sizes = Counter(finding[:2] for finding in findings)
    expected = [
        (*stratum, index + 1, size)
        for stratum, size in stratum_sizes.items()
        for index in range(min(size, 25))
    ]
    assert [row[:4] for row in sample] == sorted(expected)
    assert len({row[:2] + row[4:] for row in sample} & set(findings)) == len(sample)
    repartitioned_df = Estate.in_folder(spark, folder).evidence.repartition(7)
    assert rows(patterns.review_sample(repartitioned_df, 25, seed=0)) == sample


def test_review_sample_is_not_biased_by_record_order(spark):
    records = [observed("vm", f"db{i}", f"option {i % 20}") for i in range(4000)]
    evidence_df = Estate(make_exports(spark, usage_evidence=records)).evidence
    sample_df = patterns.review_sample(evidence_df, 25, seed=0)
    assert 0.4 < sample_df.where("record_no <= 2000").count() / 500 < 0.6


def test_classifier_beats_majority_baseline_on_test_set(spark, medium_estate, tmp_path):
    actual = predictions.verify_result_classifier(
        spark, medium_estate, str(tmp_path)
    ).toPandas()
    [(record_count,)] = run_exact_query(
        medium_estate,
        "SELECT count(DISTINCT record_no) FROM keyed_evidence WHERE priority > 0",
    )
    assert len(actual) == actual.record_no.nunique() == record_count
    assert set(actual.predicted) == set(verify_results.CLASSES)
    assert actual.confidence.between(0, 1).all()
    held_out = actual[actual.role == "test"]
    accuracy = (held_out.predicted == held_out.label).mean()
    baseline_accuracy = held_out.label.value_counts(normalize=True).max()
    assert accuracy > baseline_accuracy + 0.15
    metrics = read_table(spark, f"{tmp_path}/verify_result_evaluation").first()
    assert tuple(metrics) == pytest.approx((len(held_out), accuracy, baseline_accuracy))


def test_classifier_fits_on_training_records_only(spark):
    def make_records(count, result, timestamp):
        return [
            observed("vm", "db", "a", result, collected_at=timestamp, total_samples=9)
        ] * count

    cutoff = at(days=273)
    evidence = (
        make_records(5, "cloned", at())
        + make_records(50, "used", cutoff)
        + make_records(50, "used", None)
    )
    evidence += make_records(1, "verify", at())
    evidence_df = Estate(make_exports(spark, usage_evidence=evidence)).evidence
    predictions_df = verify_results.classify_results(
        evidence_df, cutoff.date()
    ).predictions
    expected = {
        ("train", "cloned"): 5,
        ("test", "cloned"): 100,
        ("review", "cloned"): 1,
    }
    assert Counter(rows(predictions_df, "role", "predicted")) == expected


def test_core_estimates_beat_median_baseline(spark, large_estate):
    actual = predictions.host_core_estimate(spark, large_estate).toPandas()
    assert [(len(actual),)] == run_exact_query(
        large_estate, "SELECT count(*) FROM host_specs"
    )
    assert (actual.estimated_cores > 0).all()
    labelled = actual.dropna()
    mae = (labelled.estimated_cores - labelled.known_cores).abs().mean()
    assert (
        mae < 0.6 * (labelled.known_cores - labelled.known_cores.median()).abs().mean()
    )


def test_core_estimate_excludes_own_core_count(spark):
    def estimate_first_host(own_cores, peers):
        core_counts = [own_cores] + [24] * peers
        records = [
            host(
                f"h{i}",
                cores=cores,
                cpu_model="X",
                total_number_of_processors=2 if i else 4,
            )
            for i, cores in enumerate(core_counts)
        ]
        specs_df = Estate(make_exports(spark, physical_hosts=records)).host_specs
        return rows(host_cores.estimate_cores(specs_df))[0]

    assert estimate_first_host(400, peers=6) == ("h0", 400, 48)
    assert estimate_first_host(1, peers=6) == ("h0", None, 48)
    assert estimate_first_host(400, peers=0) == ("h0", 400, host_cores.FALLBACK_CORES)


def test_segments_reduce_variance_and_report_exact_centroid_distances(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in rows(predictions.database_usage_segments(spark, folder))
    }
    baskets = run_exact_query(
        folder,
        """SELECT device_key, db_key, list(option_key)
        FROM best_evidence WHERE priority = 4 GROUP BY ALL""",
    )
    assert len(actual) == len(baskets)
    vectors = pd.DataFrame(
        [dict.fromkeys(options, 1) for *_, options in baskets]
    ).fillna(0)
    option_counts, segments, distances = map(
        list, zip(*(actual[basket[:2]] for basket in baskets))
    )
    centroids = vectors.groupby(segments).transform("mean")
    assert option_counts == vectors.sum(axis=1).tolist() and set(segments) == set(
        range(6)
    )
    assert distances == pytest.approx(
        ((vectors - centroids) ** 2).sum(axis=1).tolist(), abs=1e-9
    )
    assert sum(distances) < 0.8 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_risk_model_beats_base_rate_on_scanned_databases(spark, large_estate):
    actual = (
        predictions.unscanned_database_risk(spark, large_estate).toArrow().to_pandas()
    )
    count_sql = "SELECT (SELECT count(*) FROM keyed_databases) * (SELECT count(*) FROM option_catalog)"
    assert [(len(actual),)] == run_exact_query(large_estate, count_sql)
    assert actual.probability.between(0, 1).all()
    scanned = actual[actual.used.notna()].astype({"used": float})
    base_rate = scanned.groupby("option_key").used.transform("mean")
    brier_score = ((scanned.used - scanned.probability) ** 2).mean()
    assert brier_score < 0.97 * ((scanned.used - base_rate) ** 2).mean()


def test_risk_estimate_excludes_own_evidence(spark, folder):
    estate = Estate.in_folder(spark, folder)
    [(device, database, device_key, db_key, used_options)] = run_exact_query(
        folder,
        """SELECT device_name, database_name, device_key, db_key,
            list(option_key ORDER BY option_key)
        FROM keyed_databases JOIN database_cells USING (device_name, database_name)
        WHERE priority = 4 GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1""",
    )
    is_target = fold("device_name").eqNullSafe(device_key) & fold(
        "database_name"
    ).eqNullSafe(db_key)

    def estimate_risk(evidence_df):
        df = unscanned_risk.estimate_usage_risk(estate.installed, evidence_df)
        target_df = df.where(
            (df.device_name == device) & (df.database_name == database)
        )
        return rows(target_df, "option_key", "used", "probability")

    scanned = estimate_risk(estate.evidence)
    unscanned = estimate_risk(estate.evidence.where(~is_target))
    assert [option for option, is_used, _ in scanned if is_used] == used_options
    assert unscanned == [
        (option, None, probability) for option, _, probability in scanned
    ]


@pytest.mark.parametrize("own", [(None, None), (None, "db1"), ("vm1", None)])
def test_risk_estimate_excludes_own_evidence_with_null_names(spark, own):
    names = [
        (device, f"db{n}")
        for device in (None, *(f"vm{n}" for n in range(20)))
        for n in range(3)
    ]
    names += [(None, None), ("vm1", None)]

    def estimate_risk(scanned):
        results = [
            "used" if device in (None, "vm1", "vm2", "vm3") else "verify"
            for device, _ in scanned
        ]
        evidence = [
            observed(*name, "Cache", result) for name, result in zip(scanned, results)
        ]
        databases = [installed(*name) for name in names]
        estate = Estate(
            make_exports(spark, usage_evidence=evidence, installed_databases=databases)
        )
        risk_rows = rows(
            unscanned_risk.estimate_usage_risk(estate.installed, estate.evidence)
        )
        return [row[-2:] for row in risk_rows if row[:2] == own]

    [(is_used, probability)] = estimate_risk(names)
    assert is_used and estimate_risk([name for name in names if name != own]) == [
        (None, probability)
    ]
