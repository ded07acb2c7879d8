from __future__ import annotations

import pytest

from liftline import Policy, Roles, Settings
from liftline.operators import validation
from liftline.operators.scores import alignment_report
from liftline.operators.summaries import arm_summary
from liftline.runtime import literal_table
from liftline.sources import csv_exports
from liftline.sources.experiment import load_experiment
from tests.made_up import N_UNITS

SHOP_ROLES = Roles(
    "person",
    features=("age",),
    skewed=(),
    treatment="mailed",
    outcome="came",
    secondary_outcome="paid",
)
HEADER = "age,mailed,came,paid"


def test_load_experiment_reports_all_missing_columns(spark, tables, tmp_path):
    tables.units().drop("f3", "visit").limit(5).write.parquet(str(tmp_path / "units"))
    with pytest.raises(ValueError, match="Missing columns: f3, visit"):
        load_experiment(spark, str(tmp_path / "units"))


def test_subsample_preserves_extra_columns(spark, tables):
    sample = load_experiment(
        spark, tables.path("trial_units"), Settings(subsample_size=500)
    )
    assert (sample.count(), sample.columns) == (500, tables.units().columns)


def test_csv_directory_loads_train_file_with_custom_roles_and_generated_ids(
    spark, tmp_path
):
    (tmp_path / "train.csv").write_text(
        f"{HEADER}\n31.5,1,1,0\nunknown,1,0,0\n40,0,0,0\n"
    )
    (tmp_path / "test.csv").write_text(f"{HEADER}\n50,0,1,1\n")
    units = load_experiment(spark, str(tmp_path), Settings(roles=SHOP_ROLES), "csv")
    assert [row["age"] for row in units.orderBy("person").collect()] == [
        31.5,
        None,
        40.0,
    ]
    summary = (
        arm_summary(units, SHOP_ROLES).select("segment", "n", "came_rate").collect()
    )
    assert summary == [("overall", 3, 1 / 3), ("treated", 2, 0.5), ("control", 1, 0.0)]


def test_every_unit_is_valid_or_has_rejection_reason(tables):
    reason_counts = dict(
        validation.unusable_units(tables.units()).groupBy("reason").count().collect()
    )
    assert set(reason_counts) == {"bad_flag", "bad_feature"}
    assert sum(reason_counts.values()) + tables.usable_units().count() == N_UNITS


def test_strict_binary_check_reports_invalid_columns_and_values(tables):
    with pytest.raises(
        ValueError,
        match="treatment = null, treatment = -1, treatment = 2, treatment = 10",
    ):
        validation.binary_report(tables.units(), strict=True)
    assert all(
        row["passed"]
        for row in validation.binary_report(
            tables.usable_units(), strict=True
        ).collect()
    )


def test_strict_checks_report_all_failing_columns_and_models(spark):
    units = spark.range(30).selectExpr(
        "id AS unit_id", "7 AS treatment", "0 AS visit", "int(id + 2) AS conversion"
    )
    with pytest.raises(
        ValueError, match="conversion = 21 and 10 more values; treatment = 7$"
    ):
        validation.binary_report(units, strict=True)
    with pytest.raises(ValueError, match="do not line up") as exc_info:
        alignment_report(
            units.selectExpr("string(unit_id) AS model", "unit_id", "0d AS tau_hat"),
            units,
            strict=True,
        )
    assert str(exc_info.value).count("29 missing") == 30


def test_strict_alignment_check_reports_only_misaligned_model(spark):
    units = spark.range(2).toDF("unit_id")
    rows = [
        ("whole", 0, 0.1),
        ("whole", 1, None),
        ("patchy", 0, 0.1),
        ("patchy", 0, 0.1),
        ("patchy", 9, 0.1),
    ]
    scores = literal_table(spark, rows, "model string, unit_id long, tau_hat double")
    with pytest.raises(
        ValueError, match=r"units: patchy \(1 repeated, 1 foreign, 1 missing\)$"
    ):
        alignment_report(scores, units, strict=True)
    assert alignment_report(
        scores.where("model = 'whole'"), units, strict=True
    ).first()["aligned"]


def test_csv_ingestion_is_idempotent_and_quarantines_invalid_input(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def load():
        loaded = csv_exports.load_exports(
            csv_exports.read_lines(spark, str(input_dir)), store, SHOP_ROLES
        )
        return sorted(loaded.select("age", "mailed").collect())

    # The malformed lines are synthetic test data.
    (input_dir / "a.csv").write_text(
        f"{HEADER}\n1,1,0,0\n\n1,1,0,0\nold,1,0,0\n2,7,0,0\n3,1\n"
    )
    (input_dir / "b.csv").write_text("age,Mailed,came\n4,1,0\n")
    assert load() == load() == [(1.0, 1), (1.0, 1)]
    quarantined = dict(
        csv_exports.quarantined_lines(store).select("line", "reason").collect()
    )
    assert quarantined == {
        "old,1,0,0": "bad_feature",
        "2,7,0,0": "bad_flag",
        "3,1": "wrong_field_count",
    }
    [(file_id, reason)] = csv_exports.rejected_files(store).collect()
    assert file_id.endswith("/b.csv")
    assert reason == "missing columns: mailed, paid"

    (input_dir / "b.csv").write_text("paid,came,extra,mailed,age\n0,0,x,0,4\n")
    assert load() == [(1.0, 1), (1.0, 1), (4.0, 0)]
    assert csv_exports.rejected_files(store).isEmpty()


def test_csv_header_applies_across_input_splits(spark, store, tmp_path, request):
    (tmp_path / "large.csv").write_text(
        "\n".join([HEADER, *(f"{age},1,0,0" for age in range(2000))])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    loaded = csv_exports.load_exports(
        csv_exports.read_lines(spark, str(tmp_path / "large.csv")), store, SHOP_ROLES
    )
    assert sorted(row["age"] for row in loaded.collect()) == list(range(2000))


def test_csv_ingestion_is_idempotent_when_input_splits_change(
    spark, store, tmp_path, request, monkeypatch
):
    def append_with_larger_splits(*args, append=store.append, **kwargs):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
        append(*args, **kwargs)

    (tmp_path / "inbox").mkdir()
    for file_index in range(8):
        lines = [
            HEADER,
            *(f"{age},1,0,0" for age in range(100)),
            "a line broken for this test",
        ]
        (tmp_path / "inbox" / f"{file_index}.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    monkeypatch.setattr(store, "append", append_with_larger_splits)
    for _ in range(2):
        assert (
            csv_exports.load_exports(
                csv_exports.read_lines(spark, f"{tmp_path}/inbox"), store, SHOP_ROLES
            ).count()
            == 800
        )
    assert [
        row["line_no"] for row in csv_exports.quarantined_lines(store).collect()
    ] == [102] * 8
    assert csv_exports.read_lines(
        spark, f"{tmp_path}/inbox", loaded_into=store
    ).isEmpty()


def test_settings_load_from_dict_and_reject_invalid_input():
    settings = Settings.from_dict(
        {"seed": 1, "roles": {"features": ["a"], "skewed": []}, "policy": {"budget": 9}}
    )
    assert settings == Settings(
        Roles(features=("a",), skewed=()), seed=1, policy=Policy(budget=9)
    )
    with pytest.raises(ValueError, match="are not: b"):
        Roles(features=("a",), skewed=("b",))
    with pytest.raises(TypeError, match="sead"):
        Settings.from_dict({"sead": 1})
