"""The command line runs a refresh and both reports over one warehouse folder."""

from ledgerstack.__main__ import main
from tests.fixtures import edge_rows, write_sources


def test_refresh_then_reports(spark, tmp_path, capsys):
    src = write_sources(spark, str(tmp_path / "src"), edge_rows())
    wh = str(tmp_path / "wh")
    assert main(["refresh", src, wh]) == 0
    out = capsys.readouterr().out.splitlines()
    assert "gold\tFactTransaction\t7" in out and "silver\tCustomerClean\t4" in out
    assert main(["daily-report", wh, "2024-03-01", "2024-03-02"]) == 0
    out = capsys.readouterr().out
    assert "2024-03-01|3" in out.replace(" ", "") and "2024-03-02|2" in out.replace(" ", "")
    assert main(["balance-report", wh, "[a-c]o"]) == 0
    assert "BO DIAZ" in capsys.readouterr().out
