import gzip

import pytest
from ludorec.plans import ingest
from ludorec.sources.patterns import split_patterns
from ludorec.sources.quarantine import MalformedInputError
from tests.support import configured, append_rows, collect_sorted_rows


def test_exported_file_can_be_scanned_as_directory(spark, tmp_path):
    append_rows(
        tmp_path, "saving_lines", [(9, "a.txt", "last", "in"), (2, "a.txt", "", "in")]
    )
    exported_df = ingest.scan_text(
        spark, str(tmp_path), export_root=f"file://{tmp_path}/text"
    )
    assert collect_sorted_rows(exported_df) == [
        ("in", "a.txt", 1, ""),
        ("in", "a.txt", 2, "last"),
    ]
    partition_uri = f"file://{tmp_path}/text/input_path=in/file_name=a.txt"
    rescanned_df = ingest.scan_text(spark, str(tmp_path), input_root=partition_uri)
    assert [text for *_, text in collect_sorted_rows(rescanned_df)] == ["", "last"]


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)


def test_scan_is_recursive_and_treats_glob_characters_literally(spark, tmp_path):
    root = tmp_path / "a {root}"
    write_files(
        root,
        {"g[1]/a.txt": "a", "g[1]/day=1/b.txt": "b", "g1/c.txt": "c", "d.txt": "d"},
    )
    assert collect_sorted_rows(
        ingest.scan_text(spark, "", input_root=str(root), paths=["g[1]"])
    ) == [
        ("g[1]", "a.txt", 1, "a"),
        ("g[1]", "day=1/b.txt", 1, "b"),
    ]
    all_lines_df = ingest.scan_text(spark, "", input_root=str(root), strict=True)
    expected_files = [
        (".", "d.txt"),
        ("g1", "c.txt"),
        ("g[1]", "a.txt"),
        ("g[1]/day=1", "b.txt"),
    ]
    assert [row[:2] for row in collect_sorted_rows(all_lines_df)] == expected_files


@pytest.mark.parametrize("n_parts", ["1", "4"])
def test_byte_order_marks_are_preserved_for_any_partition_count(
    spark, tmp_path, as_if_huge, n_parts
):
    rows = [(n, f"{n // 25}.txt", f"\ufeff{n},90,1000", "in") for n in range(40)]
    append_rows(tmp_path, "saving_lines", rows)
    append_rows(tmp_path, "dataset_files", [("a", "in", "in")])
    with configured(spark, {"spark.sql.shuffle.partitions": n_parts}):
        actual = collect_sorted_rows(ingest.scan_text(spark, str(tmp_path)))
        assert [row[-1] for row in actual] == [row[2] for row in rows]
        assert ingest.load_datasets(spark, str(tmp_path)).isEmpty()


def test_split_patterns_preserves_nested_and_escaped_commas():
    assert split_patterns(r"a/{b,{c,d}},[,x],e\,f,") == ["a/{b,{c,d}}", "[,x]", r"e\,f"]


def test_patterns_may_be_uris_without_a_common_root(spark, tmp_path):
    write_files(tmp_path, {"here/a.txt": "1,2,3", "there/b.txt": "4,5,6000\nguest,5,6"})
    inputs = {"both": f"{tmp_path.as_uri()}/here/*.txt,{tmp_path.as_uri()}/th?re"}
    options = {"inputs": inputs, "input_root": str(tmp_path / "unused")}
    assert collect_sorted_rows(ingest.load_input_patterns(spark, "", **options)) == [
        ("both", f"{tmp_path}/here", "a.txt", 1, 2, 0.0),
        ("both", f"{tmp_path}/there", "b.txt", 4, 5, 1.0),
    ]
    with pytest.raises(MalformedInputError):
        ingest.load_input_patterns(spark, "", strict=True, **options)
