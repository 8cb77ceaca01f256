"""Test the command-line interface."""

import pytest

from cartloom.cli import main
from tests.helpers import TEXTBOOK_LINES, write_lines


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["mine"],
        ["mine", "in"],
        ["mine", "in", "0"],
        ["mine", "in", "1.5"],
        ["query", "nothing", "a", "b"],
    ],
)
def test_invalid_arguments_exit_with_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_commands_print_summaries(spark, tmp_path, sample_dir, capsys):
    input_dir = write_lines(tmp_path / "in/a.tsv", TEXTBOOK_LINES)
    main(["mine", input_dir, "0.5"])
    main(["validate", input_dir, str(tmp_path / "findings")])
    main(["load", input_dir, str(tmp_path / "table")])
    main(
        [
            "query",
            "support_threshold",
            sample_dir("0.001"),
            str(tmp_path / "thresholds"),
        ]
    )
    output_prefixes = [
        " ".join(line.split()[:3]) for line in capsys.readouterr().out.splitlines()
    ]
    assert output_prefixes == [
        "9 frequent itemsets",
        "0 of 1",
        "1 new files",
        "4 rows written",
    ]


def test_export_writes_to_output_dir_and_rerun_overwrites(spark, tmp_path, sample_dir):
    exports = []
    for _ in range(2):
        main(["query", "export_named_itemsets", sample_dir("0.001"), str(tmp_path)])
        exports.append(
            {
                file.name: file.stat().st_size
                for file in tmp_path.glob("files/part-*.csv")
            }
        )
    assert exports[0].keys().isdisjoint(exports[1])
    assert sum(exports[0].values()) == sum(exports[1].values()) > 0
