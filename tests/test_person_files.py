"""Person records from JSON lines and delimited text."""

from tessera.plans.person_files import PERSON, load_person_files, persons_aged


def test_loads_both_kinds_of_file(spark, tmp_path):
    # Made-up persons: one field missing in JSON, empty fields in text.
    (tmp_path / "a.json").write_text('{"person_id": 2, "AGEP": 19, "WAGP": 0.1}\n{"person_id": 4, "AGEP": 20}\n')
    (tmp_path / "a.txt").write_text("1, 13, , 1234567.25, , , 5, , , , , , 21, \n3, , , , , , , , , , , , , \n")
    people = load_person_files(spark, str(tmp_path / "a.json"), str(tmp_path / "a.txt"))
    assert people.columns == ["source", *PERSON.names]
    assert [f.dataType for f in people.schema.fields[1:]] == [f.dataType for f in PERSON.fields]
    rows = {r.person_id: r for r in people.collect()}
    assert {k: r.source for k, r in rows.items()} == {1: "text", 2: "json", 3: "text", 4: "json"}
    assert (rows[1].AGEP, rows[1].COW, rows[1].WAGP, rows[1].MAR, rows[1].SCHL, rows[1].WKW) == (13, None, 1234567.25, 5, 21, None)
    assert rows[2].WAGP == 0.1 and rows[2].COW is None and rows[3].AGEP is None
    assert sorted(r.person_id for r in persons_aged(spark, people, 13, 19).collect()) == [1, 2]
