"""Landing CSV scan and manifest on small hand-made files."""

from __future__ import annotations

import csv
import os
import tempfile

from vitalspark.plans.pipeline import ingest_landing, load_any_header, read_bronze
from vitalspark.plans.pipeline_tables import Tables
from vitalspark.schemas import CLAIMS

from .helpers import CLAIM

FILES = {
    # Reordered header, quoted comma, line break, doubled quote, non-ASCII text, a short line.
    "landing/2025-01-01/claims_a.csv": 'b,a\n"x,1","line\nbreak"\nshort\n"é""q",\n',
    "landing/2025-01-01/claims_long.csv": "a,b\n1,2\n1,2,\n",
    "landing/2025-01-01/claims_nohdr.csv": "1,2\n3,4\n",
    "landing/2025-01-01/claims_hdr.csv": "a,b\n",
    "landing/2025-01-01/claims_one.csv": "1,2\n",
    "landing/2025-01-01/claims_zero.csv": "",
}


def _write(root: str) -> None:
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_repaired_and_oddly_named_files_load(spark):
    """A first load without rows, a name with a space, a percent sign and a plus, and a short line with a long quoted field."""
    root = tempfile.mkdtemp(prefix="landing-")
    tables = Tables(tempfile.mkdtemp(prefix="warehouse-"))
    names = ["landing/2025-01-01/claims_a b%20c+d.csv", "landing/2025-01-01/claims_bad.csv"]
    header = ",".join(CLAIMS.columns)
    line = ",".join(f"v{i}" for i in range(len(CLAIMS.columns)))

    def load(texts):
        for name, text in zip(names, texts):
            os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
            with open(os.path.join(root, name), "w", encoding="utf-8") as f:
                f.write(text)
        log = ingest_landing(spark, root, names, tables, "run")
        return [(r.status, r.rows_read, r.rows_inserted) for r in log.orderBy("source_file").collect()]

    assert load(["\n", f"{line}\n"]) == [("FAILED", 0, 0), ("FAILED", 0, 0)]
    long_field = '"' + "x" * 30_000 + '"'
    assert load([f"{header}\n{line}\n{long_field}\n", f"{header}\n{line}\n"]) == [("SUCCESS", 2, 2), ("SUCCESS", 1, 1)]
    assert {r.source_file for r in read_bronze(spark, tables, CLAIMS).collect()} == set(names)


def test_files_with_any_header_load(spark):
    """Made-up claim files: reversed, extended and shortened headers, a repeated line, and one name given twice."""
    root, tables = tempfile.mkdtemp(prefix="landing-"), Tables(tempfile.mkdtemp(prefix="wh-"))
    names = list(CLAIMS.columns)
    line = [CLAIM[c] for c in names]
    files = {
        "reversed": [names[::-1], line[::-1], line[::-1]],
        "extended": [[*names, "note", "more, or less"], [*line, "1", "NA"], [*line, "2", 'a "b"'], [*line, "2", 'a "b"']],
        "optional": [[c for c in names if c != "procedure_code"], [CLAIM[c] for c in names if c != "procedure_code"]],
        "required": [names[:-1], line[:-1]],
        "twice": [[*names, "note", "note"], [*line, "1", "2"]],
        "long": [names, [*line, "more"]],
    }
    paths = [f"landing/2025-05-10/claims_{name}.csv" for name in files]
    for path, rows in zip(paths, files.values()):
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
    for run_id in ("first", "again"):
        found = load_any_header(spark, root, paths, CLAIMS, tables, run_id).collect()
        got = {(r.source_file.split("_")[1][:-4], r.line_no): (r.extra_columns, r.is_valid) for r in found}
        assert got == {
            ("reversed", 1): ({}, True), ("extended", 1): ({"note": "1", "more, or less": None}, True),
            ("extended", 2): ({"note": "2", "more, or less": 'a "b"'}, True), ("optional", 1): ({}, True), ("required", 1): ({}, False),
        }
        assert all(r.claim_id == CLAIM["claim_id"] and r.claim_amount == CLAIM["claim_amount"] for r in found)
        bronze = read_bronze(spark, tables, CLAIMS).collect()
        assert len(bronze) == 5 and {r.payload.get("note") for r in bronze} == {None, "1", "2"}
