"""Test the file linking jobs directly and through the CLI. All names in the data are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import ASSET_RECORDS, CATALOG_RECORDS
from tests.support import to_multiset, create_df
from tunetie.cli import main
from tunetie.jobs.link_catalogs import MultiCatalogJob
from tunetie.jobs.link_deliveries import DeliveryJob
from tunetie.jobs.link_files import ExactLinkJob, FuzzyLinkJob
from tunetie.jobs.settings import InputSettings
from tunetie.learning.classifier import ClassifierJob
from tunetie.sources.layouts import LayoutError

CATALOG_CSV = '''Custom ID,COMPOSER,Title,ISWC,Notes
10,Ada Abbott,"Blue, Moon",,x
009,ada abbott,"""Blue, Moon""",,x
11,Unknown,Null,,x
'''
ASSETS_CSV = """:writers:asset_id:title
0:"Bbott: Ada":A1:Blue, Moon
1:Uma Engel:A2:Blue, Moon
2:NA:A3:NULL
3:Ada Abbott:A4:Glue, Moon
4:Ada Abbott::Blue, Moon
"""
MATCH_ROW = ("match", 9, "A1", "BLUE, MOON", "ADA ABBOTT", "BBOTT: ADA")
REVIEW_ROW = ("review", 11, "A3", "NULL", None, "NA")


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "catalog.csv").write_text(CATALOG_CSV)
    (tmp_path / "assets.csv").write_text(ASSETS_CSV)
    return str(tmp_path / "catalog.csv"), str(tmp_path / "assets.csv")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_csv_records(*folder: str) -> list[list[str]]:
    files = sorted(Path(*folder).glob("part-*"))
    return [
        record for file in files for record in csv.reader(file.read_text().splitlines())
    ]


def test_exact_link_writes_sorted_clean_inputs_matches_and_review_queue(
    spark, inputs, output
):
    assert to_multiset(ExactLinkJob(spark, output).run(*inputs)) == to_multiset(
        [MATCH_ROW, REVIEW_ROW]
    )
    header = ["song_id", "asset_id", "title", "composer", "writers"]
    assert read_csv_records(output, "matches") == [header, ["9", *MATCH_ROW[2:]]]
    assert read_csv_records(output, "review") == [
        header,
        ["11", "A3", "NULL", "", "NA"],
    ]
    assert [row[0] for row in read_csv_records(output, "clean_catalog")] == [
        "song_id",
        "9",
        "11",
    ]
    assert [row[0] for row in read_csv_records(output, "clean_assets")][1:] == [
        "A1",
        "A2",
        "A4",
        "A3",
    ]


def test_rerun_overwrites_previous_output(spark, inputs, output):
    ExactLinkJob(spark, output).run(*inputs)
    assert to_multiset(
        ExactLinkJob(spark, output, minimum=96).run(*inputs)
    ) == to_multiset([REVIEW_ROW])


def test_resume_needs_no_inputs_and_overwrites_partial_output(spark, inputs, output):
    ExactLinkJob(spark, output).score(*inputs)
    Path(output, "matches").mkdir()
    Path(output, "matches", "part-0.csv").write_text("song_id,asset_id\n9,A")

    job = ExactLinkJob(spark, output)
    for _ in range(2):
        outputs = job.resume("gone", "gone")
        assert to_multiset(outputs) == to_multiset([MATCH_ROW, REVIEW_ROW])
    audited = job.audit(outputs).select("outcome", "score", "asset_id")
    assert to_multiset(audited) == to_multiset(
        [("match", 95, "A1"), ("reject", 21, "A2"), ("review", None, "A3")]
    )


def test_candidates_from_failed_run_are_not_reused(spark, inputs, output):
    job = ExactLinkJob(spark, output)
    job.score(*inputs)
    Path(inputs[0]).write_text(CATALOG_CSV + "not a number,a,b,c,d\n")
    with pytest.raises(Exception, match="song_id is not a bigint: not a number"):
        job.score(*inputs)
    with pytest.raises(FileNotFoundError):
        job.finish()
    Path(inputs[0]).write_text(CATALOG_CSV)
    assert to_multiset(job.resume(*inputs)) == to_multiset([MATCH_ROW, REVIEW_ROW])


@pytest.mark.parametrize("job", [ExactLinkJob, FuzzyLinkJob])
def test_missing_column_fails_job_before_writing(spark, inputs, output, job):
    with pytest.raises(LayoutError, match="asset_id"):
        job(spark, output).run(inputs[0], inputs[0])
    assert not Path(output).exists()


def test_fuzzy_link_writes_all_pairs_without_headers_and_never_overwrites(
    spark, inputs, output
):
    pairs = (
        FuzzyLinkJob(spark, output)
        .run(*inputs)
        .select("custom_id", "asset_id", "distance")
    )
    expected = [("009", "A1", 10), ("009", "A2", 8), ("009", "A4", 0), ("11", "A3", 6)]
    assert to_multiset(pairs) == to_multiset(expected)
    written = read_csv_records(output)
    assert len(written) == len(expected)
    with pytest.raises(FileExistsError):
        FuzzyLinkJob(spark, output, max_distance=0).run(*inputs)
    assert read_csv_records(output) == written


def test_delivery_quarantine_is_idempotent(spark, output):
    records = create_df(spark, CATALOG_RECORDS, "catalog_csv"), create_df(
        spark, ASSET_RECORDS, "asset_csv"
    )
    job = DeliveryJob(spark, output)
    quarantined = to_multiset(job.quarantine(*records))
    linked = job.link(*records).select("outcome", "song_id", "asset_id")
    assert to_multiset(linked) == to_multiset(
        [("match", "007", "E1"), ("review", "9", "E3")]
    )
    assert to_multiset(spark.read.parquet(f"{output}/quarantine")) == quarantined


def test_rerunning_one_catalog_overwrites_only_its_directory(spark, output):
    songs = create_df(
        spark, [(1, "GO", "ADA")], "id int, title string, composer string"
    )
    assets = create_df(
        spark, [("A", "GO", "ADA")], "asset_id string, title string, writers string"
    )
    job = MultiCatalogJob(spark, output)
    assert job.run({"first": songs, "second": songs}, assets).count() == 2
    job.run({"second": songs.filter("id = 2")}, assets)
    assert spark.read.parquet(f"{output}/first").count() == 1
    assert spark.read.parquet(f"{output}/second").count() == 0
    with pytest.raises(ValueError, match="folder names"):
        job.run({"..": songs}, assets)


@pytest.mark.usefixtures("spark")
def test_cli_runs_exact_and_fuzzy_link_jobs(inputs, output, capsys):
    main(["exact-link", *inputs, f"{output}/exact", "--text-ids"])
    assert read_csv_records(output, "exact", "matches")[1][:2] == ["009", "A1"]

    fuzzy_args = [
        "fuzzy-link",
        *inputs,
        f"{output}/fuzzy",
        "--max-writer-distance",
        "0",
    ]
    main(fuzzy_args)
    assert [row[:2] for row in read_csv_records(output, "fuzzy")] == [["009", "A4"]]
    with pytest.raises(SystemExit, match="1"):
        main(fuzzy_args)
    assert "exists already" in capsys.readouterr().err


def test_cli_links_malformed_deliveries(spark, inputs, output, tmp_path):
    files = {
        "faulty.csv": ASSETS_CSV + '5:short\n6:"broken off\ninside',
        "returns.csv": ":asset_id:title:writers\r\n0:A9:Null:Uma Engel\r\n",
        "header.csv": "a,b\n",
        "empty.csv": "",
    }
    (tmp_path / "exports").mkdir()
    for name, content in files.items():
        (tmp_path / "exports" / name).write_bytes(content.encode())
    main(["link-deliveries", inputs[0], str(tmp_path / "exports"), output])
    assert read_csv_records(output, "matches")[1][:2] == ["009", "A1"]
    assert ["11", "A9", "NULL", "", "UMA ENGEL"] in read_csv_records(output, "review")
    quarantined = spark.read.parquet(f"{output}/quarantine").select(
        "record_no", "reason"
    )
    reasons = ["no_asset_id", "field_count", "bad_quoting", "bad_quoting"]
    assert to_multiset(quarantined) == to_multiset(enumerate(reasons, start=5))
    rejected = spark.read.parquet(f"{output}/rejected_files").collect()
    assert sorted(Path(row.file_id).name for row in rejected) == [
        "empty.csv",
        "header.csv",
    ]


@pytest.mark.usefixtures("spark")
def test_cli_accepts_layouts_null_tokens_rules_and_placeholders(inputs, output):
    Path(inputs[0]).write_text(
        "By;Work;Ref\nTraditional;Glue, Moon?;1\nUma Engel;Null;NA\n"
    )
    column_args = [
        f"--catalog-column={mapping}"
        for mapping in ("By=composer", "Work=title", "Ref=song_id")
    ]
    cleaning_args = [
        "--null-token=NA",
        "--title-rule=remove_question_marks",
        "--placeholder=Traditional",
    ]
    main(
        [
            "exact-link",
            *inputs,
            output,
            "--catalog-separator=;",
            *column_args,
            *cleaning_args,
        ]
    )
    assert sorted(
        row for row in read_csv_records(output, "review") if row[0] != "song_id"
    ) == [
        ["", "A3", "NULL", "UMA ENGEL", ""],
        ["1", "A4", "GLUE, MOON", "", "ADA ABBOTT"],
    ]


def test_job_accepts_custom_cleaning_rules(spark, inputs, output):
    custom_settings = InputSettings(
        writer_rules=[lambda text: F.replace(text, F.lit("Uma "))], placeholders=["NA"]
    )
    pairs = FuzzyLinkJob(spark, output, max_distance=0, settings=custom_settings).run(
        *inputs
    )
    assert to_multiset(pairs.select("writers")) == to_multiset(
        [("BBOTT: ADA",), ("ENGEL",)]
    )


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("--title-rule=polish", "unknown rules ['polish']"),
        ("--asset-column=title=name", "must give"),
        ("--asset-separator=::", "cannot be a separator"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_cli_reports_invalid_option_value(inputs, output, capsys, option, complaint):
    with pytest.raises(SystemExit, match="1"):
        main(["exact-link", *inputs, output, option])
    assert complaint in capsys.readouterr().err and not Path(output).exists()


def test_model_saved_by_cli_can_be_reloaded(spark, small_tables, output):
    main(["query", "learned_match_classifier", small_tables, "--output", output])
    assert any(ClassifierJob(spark, output).model().weights)


def test_cli_lists_queries_and_saves_results(spark, small_tables, output, capsys):
    main(["list"])
    assert "confident_matches: Which assets are songs" in capsys.readouterr().out
    main(["query", "cleaning_funnel", small_tables, "--save", output])
    assert spark.read.parquet(output).count() == 4
