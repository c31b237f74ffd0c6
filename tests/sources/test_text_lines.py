from tests.support.comparing import assert_rows_equal
from tickdock.sources.text_lines import read_numbered_lines


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, settings):
    files = {
        "sink.log/2024-03-01--00/large": [f"line {number}" for number in range(500)],
        "sink.log/2024-03-01--01/a b+c%20é.inprogress": ["first", "", "third"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("\n".join(lines))
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    assert_rows_equal(
        read_numbered_lines(spark, str(tmp_path / "sink.log")),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )
