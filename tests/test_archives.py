"""ZIP archives of boundary files, made up for the test."""

from __future__ import annotations

import zipfile

from areastat.sources.archives import archive_extract


def test_one_row_per_member(spark, tmp_path):
    feature = "<gml:featureMember>x</gml:featureMember>"
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as archive:
        archive.writestr("folder/", "")
        archive.writestr("folder/a.gml", f"<c>{feature}{feature}</c>")
        archive.writestr("notes.txt", "境界")
    with zipfile.ZipFile(tmp_path / "two.zip", "w") as archive:
        archive.writestr("b.gml", feature)
    zipfile.ZipFile(tmp_path / "empty.zip", "w").close()
    got = {tuple(r) for r in archive_extract(spark, str(tmp_path)).select("archive", "member", "feature_count").collect()}
    assert got == {("one.zip", "folder/a.gml", 2), ("one.zip", "notes.txt", 0), ("two.zip", "b.gml", 1)}
