"""Photo files of items with odd ids. All ids and bytes are made up for the test."""

from offerline.plans.photos import write_photo_files


def test_item_ids_never_leave_the_image_folder(spark, tmp_path):
    names = {"a-1": "a-1", "a/b": "a%2Fb", "../../up": "..%2F..%2Fup", "5%2F": "5%252F", "é": "é"}
    rows = [(f"images/{item}_photo0.jpg", True, item.encode()) for item in names] + [("images/none_photo0.jpg", False, None)]
    written = write_photo_files(spark.createDataFrame(rows, "path string, ok boolean, content binary"), str(tmp_path / "out")).collect()
    assert {r.path: r.bytes for r in written} == {f"images/{name}_photo0.jpg": len(item.encode()) for item, name in names.items()}
    files = {str(f.relative_to(tmp_path)): f.read_bytes() for f in tmp_path.rglob("*") if f.is_file()}
    assert files == {f"out/images/{name}_photo0.jpg": item.encode() for item, name in names.items()}
