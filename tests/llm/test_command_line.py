import base64

import pytest

from tests.helpers import rows
from tests.llm.samples import documents
from trisketch.llm import __main__ as command_line


def test_lists_and_writes_reports(spark, small_tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    with pytest.raises(SystemExit, match="0"):
        command_line.main(["--help"])
    assert "near_copies" in capsys.readouterr().out
    command_line.main(
        ["license_labels", small_tables, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_tokenize_token_counts_and_redact_commands(spark, tmp_path, monkeypatch):
    def run_command(*args):
        command_line.main([*map(str, args), "--output", str(tmp_path / args[0])])
        return spark.read.parquet(str(tmp_path / args[0]))

    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    # The email address is synthetic test data.
    documents(spark, {1: "to a@b.example", 2: ""}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "bytes").write_bytes(
        b"\n".join(b"%s %d" % (base64.b64encode(bytes([i])), i) for i in range(256))
    )
    index_df = run_command(
        "tokenize",
        tmp_path,
        "--files",
        tmp_path / "flat files",
        "--vocabulary",
        tmp_path / "bytes",
    )
    assert rows(index_df.select("doc_id", "n_tokens")) == [(1, 14), (2, 0)]
    assert rows(
        run_command("token_counts", tmp_path / "flat files", "--separator", 256).select(
            "n_tokens"
        )
    ) == [(0,), (14,)]
    assert rows(run_command("redact", tmp_path)) == [(1, "to [EMAIL]"), (2, "")]
