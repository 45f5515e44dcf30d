import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import attempt, make_folder_document, pull
from tests.support import append_rows, to_sorted_tuples
from tramita.plans.landing.pulls import QUARANTINED_PULLS, land_report_pulls
from tramita.sources.files import Folder
from tramita.sources.json_files import read_json_report, read_post_files
from tramita.sources.schemas import text_schema
from tramita.sources.scratch import materialize, releasing_steps, scratch_path
from tramita.sources.store import Store, Table
from tramita.sources.tables import read_validated_table

NOTES_TABLE = Table("notes", "tenant string, note string", ("tenant",))


class TestStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return Store(spark, str(tmp_path / "out [1]"))

    @staticmethod
    def publish(store, *rows, table=NOTES_TABLE):
        with store.new_load() as load:
            load.write({table: store.spark.createDataFrame(list(rows), table.schema)})
        return load

    def test_reads_support_append_overwrite_and_partition_overwrite_semantics(
        self, store
    ):
        self.publish(store, ("a", "old"), ("b", "old"))
        self.publish(store, ("b", "new"))
        assert to_sorted_tuples(store.read_all(NOTES_TABLE)) == [
            ("a", "old"),
            ("b", "new"),
            ("b", "old"),
        ]
        assert to_sorted_tuples(store.read_latest(NOTES_TABLE)) == [("b", "new")]
        assert to_sorted_tuples(store.read_current(NOTES_TABLE)) == [
            ("a", "old"),
            ("b", "new"),
        ]

    def test_unwritten_table_returns_empty_dataframe_with_schema(self, store):
        for df in (
            store.read_all(NOTES_TABLE),
            store.read_latest(NOTES_TABLE),
            store.read_current(NOTES_TABLE),
        ):
            assert (df.columns, df.count()) == (["tenant", "note"], 0)

    def test_arbitrary_strings_round_trip_as_partition_values(self, store):
        rows = [
            (name, "x")
            for name in sorted(["", "007", "a/b", "*}[", "_x", "Ñu", "a%20b"])
        ]
        self.publish(store, *rows)
        assert to_sorted_tuples(store.read_current(NOTES_TABLE)) == rows
        assert sorted(value for value, _ in store.partitions(NOTES_TABLE)) == [
            name for name, _ in rows
        ]

    def test_reads_prune_unselected_partitions(self, store):
        self.publish(store, ("a", "old"), ("b", "old"))
        self.publish(store, ("b", "new"))
        appended_df = store.read_partitions(NOTES_TABLE, ["b"])
        current_df = store.read_current(NOTES_TABLE, ["b"])
        assert (to_sorted_tuples(appended_df), to_sorted_tuples(current_df)) == (
            [("b", "new"), ("b", "old")],
            [("b", "new")],
        )
        assert (len(appended_df.inputFiles()), len(current_df.inputFiles())) == (2, 1)

    def test_failed_load_is_not_visible_to_readers(self, spark, store):
        self.publish(store, ("a", "kept"))
        with pytest.raises(InterruptedError), store.new_load() as load:
            load.write(
                {
                    NOTES_TABLE: spark.createDataFrame(
                        [("a", "lost")], NOTES_TABLE.schema
                    )
                }
            )
            raise InterruptedError
        assert to_sorted_tuples(store.read_all(NOTES_TABLE)) == [("a", "kept")]
        assert self.publish(store, ("a", "next")).number == 2

    def test_concurrent_load_that_commits_second_fails(self, spark, store):
        with pytest.raises(FileExistsError), store.new_load() as slow_load:
            slow_load.write(
                {
                    NOTES_TABLE: spark.createDataFrame(
                        [("a", "slow")], NOTES_TABLE.schema
                    )
                }
            )
            self.publish(store, ("a", "fast"))
        assert to_sorted_tuples(store.read_all(NOTES_TABLE)) == [("a", "fast")]

    def test_json_output_writes_explicit_nulls(self, store):
        table = Table("records", "name string, pay double", format="json")
        load = self.publish(store, (None, float("nan")), table=table)
        text = "".join(
            file.read_text() for file in Path(load.folder.path).rglob("*.json")
        )
        assert json.loads(text) == {"name": None, "pay": None}


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(
            checkpoint_dir.removeprefix("file:") in file for file in files
        )

    def test_context_cleans_up_only_its_own_scratch_files_on_failure(self, spark):
        notes_df = spark.createDataFrame([("a", "x")], NOTES_TABLE.schema)
        outer_df = materialize(notes_df)
        with pytest.raises(InterruptedError), releasing_steps():
            scoped_df = materialize(outer_df)
            published_df = Store(spark).publish(NOTES_TABLE, scoped_df)
            raise InterruptedError
        dfs = outer_df, scoped_df, published_df, materialize(notes_df)
        files_exist = [Folder(spark, df.inputFiles()[0]).exists() for df in dfs]
        assert files_exist == [True, False, True, True]

    def test_cluster_requires_checkpoint_dir(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_schema_validation_distinguishes_missing_columns_from_nulls(spark, tmp_path):
    partial_df = spark.createDataFrame([("a", "1-9", 7)], ["tenant", "rut", "extra"])
    partial_df.write.parquet(str(tmp_path / "roster_report.parquet"))
    assert read_validated_table(
        spark, str(tmp_path), "roster_report", ["rut"]
    ).columns == ["tenant", "rut"]
    with pytest.raises(
        ValueError, match="lacks required columns: cliente, instalacion"
    ):
        read_validated_table(spark, str(tmp_path), "roster_report")


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        ("folder_report", make_folder_document(), "flog"),
        ("filing_ledger", attempt(), "fecha_contrato"),
        ("filing_ledger", attempt(), "fecha_carga"),
    ],
)
def test_schema_validation_reports_file_missing_required_column(
    spark, tmp_path, table, row, column
):
    append_rows(tmp_path, table, [row, row | {column: None}])
    assert read_validated_table(spark, str(tmp_path), table).count() == 2
    (valid_file,) = tmp_path.glob("*/*.parquet")
    append_rows(tmp_path, table, [row], without=[column])
    (invalid_file,) = set(tmp_path.glob("*/*.parquet")) - {valid_file}
    with pytest.raises(
        ValueError, match=f"^[^;]*{invalid_file.name} lacks required columns: {column}$"
    ):
        read_validated_table(spark, str(tmp_path), table)


def test_post_id_is_independent_of_mtime_and_base_dir(spark, tmp_path):
    def write_and_get_post_id(base_dir, filename, body, mtime):
        file = tmp_path / base_dir / "route=alta" / filename
        file.parent.mkdir(parents=True)
        file.write_text(body)
        os.utime(file, (mtime, mtime))
        return read_post_files(spark, str(tmp_path / base_dir)).first().post_id

    original_id = write_and_get_post_id("posts", "a.json", "{}", 1000)
    assert (
        write_and_get_post_id("restored/from tape", "a.json", "{}", 2000) == original_id
    )
    assert original_id not in (
        write_and_get_post_id("edited", "a.json", "[]", 1000),
        write_and_get_post_id("other", "b.json", "{}", 1000),
    )


def test_landing_preserves_numeric_literals_verbatim(spark, tables):
    literals = [
        "1.10",
        "1e3",
        "-0",
        "12345678901234567890.5",
        "-7",
        "[1.0,2]",
        '"a: 1.50, \\" 2.0,"',
    ]
    template = (
        '{{"rut":{0},"cliente":0,"instalacion":null,"cecos": {0} ,"faceid_enrolado":1}}'
    )
    bodies = [template.format(text) for text in (*literals, "01.5", "1.", "1, 2.5: 3")]
    landed_df = land_report_pulls(
        spark, tables(report_pulls=[pull(*pair) for pair in enumerate(bodies)])
    )
    expected = [*literals[:-1], 'a: 1.50, " 2.0,']
    assert to_sorted_tuples(landed_df, "pull_id", "rut", "cecos") == [
        (n, t, t) for n, t in enumerate(expected)
    ]


class TestJsonReports:
    @pytest.fixture
    def read(self, spark, tmp_path):
        def parse_report(body):
            (tmp_path / "report.json").write_text(body, encoding="utf-8")
            schema = text_schema("rut_dv ano")
            return to_sorted_tuples(
                read_json_report(spark, str(tmp_path / "report.json"), schema)
            )

        return parse_report

    def test_parses_array_single_object_and_empty_array(self, read):
        assert read('[{"RUT-DV": "1-9", "Año": 7},\n {}]') == [
            (None, None),
            ("1-9", "7"),
        ]
        assert read('{"R.U.T. DV": "1-9", "Otro": 1}') == [("1-9", None)]
        assert read("[]") == []

    @pytest.mark.parametrize("body", ["7", '"text"', "[1]", '[{"a": 1}'])
    def test_malformed_report_raises(self, read, body):
        with pytest.raises(Exception, match="(?i)malformed|INVALID_JSON"):
            read(body)

    def test_lands_files_partitioned_by_tenant_and_report(
        self, spark, tmp_path, output
    ):
        row = {
            "Instalación": "Sur",
            "CodCecosCR": 7,
            "Nombre Archivo": "a.pdf",
            "FLog": None,
        }
        for tenant, body in {"007": json.dumps([row], indent=1), "b": "<html>"}.items():
            partition_dir = (
                tmp_path / "raw" / f"tenant={tenant}" / "report=transferencias"
            )
            partition_dir.mkdir(parents=True)
            (partition_dir / "monday.json").write_text(body)

        landed_df = land_report_pulls(
            spark, str(tmp_path), files=str(tmp_path / "raw"), output=output
        )
        assert to_sorted_tuples(landed_df, "tenant", "instalacion", "codcecoscr") == [
            ("007", "Sur", "7")
        ]
        quarantined_df = Store(spark, output).read_all(QUARANTINED_PULLS)
        assert to_sorted_tuples(quarantined_df, "tenant", "body") == [("b", "<html>")]
