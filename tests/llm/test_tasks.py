"""The helpers that tasks use to cut up texts and to write files."""

import pyarrow as pa
import pytest

from rollbook.llm import files
from rollbook.llm.minhash import MinHasher
from rollbook.llm.tasks import text_slices


def test_slices_hold_whole_texts_and_do_not_change_what_is_computed():
    texts = pa.array(["Aa bb", None, "Cc", "A much longer text", "", "Aa BB"])
    slices = list(text_slices(texts, max_bytes=8))
    assert [part.to_pylist() for part in slices] == [
        ["Aa bb", "", "Cc"],
        ["A much longer text"],
        ["", "Aa BB"],
    ]
    first, _, last = map(MinHasher().sketch, slices)
    assert first[0] == last[1] != first[2]


def test_a_lost_attempt_leaves_no_file_and_a_repeated_one_leaves_one(tmp_path):
    target = f"file:{tmp_path}/part.rec"
    with pytest.raises(RuntimeError), files.creating(target) as stream:
        stream.write(b"ha")
        raise RuntimeError("the executor was lost")
    assert not (tmp_path / "part.rec").exists()
    for _ in range(2):
        with files.creating(target) as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]
