from edital.__main__ import main
from edital.session import new_folder


def test_pipeline_and_ask_commands(spark, odd, capsys, tmp_path):
    marts = new_folder(spark, "cli-marts")
    code = main(["pipeline", "--source", odd + "/notice_source.parquet", "--store", new_folder(spark, "cli-store"),
                 "--marts", marts, "--as-of", "2025-06-30"])
    out = capsys.readouterr().out
    assert "not_null" in out and "loaded" in out
    assert code in (0, 1)
    assert main(["ask", "--marts", marts, "select count(*) > 0 as found from mart_por_uf"]) == 0
    assert capsys.readouterr().out.strip() == '{"found":true}'
    files = [tmp_path / "good.sql", tmp_path / "bad.sql"]
    files[0].write_text("select 'ü' as letter from mart_por_uf limit 1")
    files[1].write_text("drop table mart_por_uf")
    assert main(["answer", "--marts", marts, *map(str, files)]) == 0
    assert capsys.readouterr().out.splitlines() == [
        '{"question_no":1,"status":"answered","row_no":1,"column_name":"letter","value":"ü"}',
        '{"question_no":2,"status":"refused"}',
    ]
