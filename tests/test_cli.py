from ludex import cli


def test_list_prints_names(capsys):
    assert cli.main(["list"]) == 0
    assert "build_ratings" in capsys.readouterr().out.split()
