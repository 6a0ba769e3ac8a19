"""Feed files leave the drop folder once their lines are stored, also after a stop."""

from __future__ import annotations

import pytest

from supplylens.streaming import archive

# Made-up feed files: two readable, one without records, one that does not decode, one that is no feed.
FILES = {"fournisseur_1.csv": b"ref_produit;usine\nP1;u1\n;u2\n", "produit_1.csv": "ref_produit;collection\nP1;été\n".encode("cp1252"),
         "fournisseur_empty.csv": b"ref_produit;usine\n", "fournisseur_bad.csv": b"ref_produit;usine\nP2;\x81\n",
         "notes.txt": b"hello"}
STAY = {"fournisseur_bad.csv", "notes.txt"}


@pytest.fixture()
def folders(tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    for name, content in FILES.items():
        (drop / name).write_bytes(content)
    return drop, tmp_path / "backup", tmp_path / "out"


def run(spark, folders) -> None:
    archive.run_archive(spark, *map(str, folders))


def check(spark, folders) -> None:
    drop, backup, out = folders
    assert {f.name for f in drop.iterdir() if not f.name.startswith(".")} == STAY
    moved = {f.name: f.read_bytes() for f in backup.iterdir() if not f.name.startswith(".")}
    assert moved == {name: content for name, content in FILES.items() if name not in STAY}
    rows = {r["file_name"]: (r["kind"], r["archived"], r["lines"]) for r in archive.archived_files(spark, str(out)).collect()}
    assert rows == {"fournisseur_1.csv": ("fournisseur", True, 2), "produit_1.csv": ("produit", True, 1),
                    "fournisseur_empty.csv": ("fournisseur", True, 0), "fournisseur_bad.csv": ("fournisseur", False, None),
                    "notes.txt": ("rejected", False, None)}
    lines = spark.read.parquet(f"{out}/lines_fournisseur").select("ref_produit", "usine").collect()
    assert sorted(map(tuple, lines), key=str) == [("P1", "u1"), (None, "u2")]


def test_files_move_once(spark, folders):
    run(spark, folders)
    check(spark, folders)
    run(spark, folders)
    check(spark, folders)


def test_a_stop_between_two_moves_loses_nothing(spark, folders, monkeypatch):
    move = archive.move_files

    def stop(listed, *both):
        move(listed.orderBy("file_name").limit(1), *both)
        raise RuntimeError("stopped")

    monkeypatch.setattr(archive, "move_files", stop)
    with pytest.raises(Exception, match="stopped"):
        run(spark, folders)
    assert len([f for f in folders[0].iterdir() if not f.name.startswith(".")]) == len(FILES) - 1
    monkeypatch.undo()
    run(spark, folders)
    check(spark, folders)


def test_an_archived_file_is_never_replaced(spark, folders):
    drop, backup, out = folders
    backup.mkdir()
    (backup / "produit_1.csv").write_bytes(b"older")
    run(spark, folders)
    assert (backup / "produit_1.csv").read_bytes() == b"older" and (drop / "produit_1.csv").exists()
    row = spark.read.parquet(f"{out}/files").where("file_name = 'produit_1.csv'").first()
    assert row["reason"] == "name already in the backup folder"
    assert spark.read.parquet(f"{out}/lines_fournisseur").count() == 2
