import csv
import os
import tempfile

from ordgap.sources.landing import read_delimited


def test_csv_and_headerless_tsv_landings(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up rows for the test: a catalogue written without a header, tab separated.
    with open(os.path.join(folder, "subgroups.txt"), "w") as f:
        f.write("SG0078\t78\tHispanic or Latino\tEthnicity\nSG0001\t1\tAll Students\tAll Students\n")
    with open(os.path.join(folder, "directory_1617.csv"), "w") as f:
        f.write("st_schid,state_abbr,survey_year,ncessch,sch_name\nWA-1-0042,WA,2016-17,530000000042,School A\n"
                "OR-5-00000000000000000123,OR,2016-17,,School B\n")
    sub = read_delimited(spark, folder, "ca_subgroups", sep="\t", header=False, path_glob="*.txt").collect()
    assert [(r.subgroup_id, r.student_group) for r in sub] == [("78", "Hispanic or Latino"), ("1", "All Students")]
    d = read_delimited(spark, folder, "school_directory", path_glob="*.csv").collect()
    assert d[0].st_schid == "WA-1-0042" and d[1].ncessch is None
    assert d[0].source_file.endswith("directory_1617.csv")


def test_files_with_their_own_column_order_are_read_by_name(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "a_1617.csv"), "w") as f:
        f.write("Sch Name,NCESSCH,st_schid,extra\nSchool A,530000000042,WA-1-0042,x\n")
    with open(os.path.join(folder, "b_1718.csv"), "w") as f:
        f.write("st_schid,state_abbr,sch_name\nOR-5-123,OR,School B\n")
    rows = {r.st_schid: r for r in read_delimited(spark, folder, "school_directory", path_glob="*.csv").collect()}
    a, b = rows["WA-1-0042"], rows["OR-5-123"]
    assert (a.sch_name, a.ncessch, a.state_abbr) == ("School A", "530000000042", None)
    assert (b.sch_name, b.ncessch, b.state_abbr) == ("School B", None, "OR")
    assert a.source_file.endswith("a_1617.csv") and b.source_file.endswith("b_1718.csv")


def test_quotes_separators_spaces_and_line_breaks_survive(spark, tmp_path):
    # Made-up values for the test.
    names = ['He said "hi", ok', "two\nlines", " outer spaces ", "a,b", '"', "007", "--"]
    for part, columns in {"one": ["School Name", "Name, old", "Type ID"], "two": ["Type ID", "School Name"]}.items():
        (tmp_path / part).mkdir()
        with open(tmp_path / part / "part-0.csv", "w", newline="") as f:
            out = csv.writer(f)
            out.writerow(columns)
            out.writerows([{"School Name": n, "Name, old": "x", "Type ID": f"{part}{i}"}[c] for c in columns] for i, n in enumerate(names))
    found = read_delimited(spark, str(tmp_path), "ca_entities", sources={str(tmp_path / "one"): "first.txt"}, missing=("--",)).collect()
    assert {r["type_id"]: r["school_name"] for r in found} == {
        f"{part}{i}": None if n == "--" else n for part in ("one", "two") for i, n in enumerate(names)}
    assert {r["source_file"] for r in found if r["type_id"].startswith("one")} == {"first.txt"}
    assert all(r["source_file"].endswith("two/part-0.csv") for r in found if r["type_id"].startswith("two"))
