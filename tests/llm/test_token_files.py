import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from estate_audit.llm.queries import packed_token_files
from estate_audit.llm.token_files import (
    IDS_PER_BLOCK,
    TokenFile,
    pack,
    read_token_files,
    unpack,
    write_token_files,
)
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def laid_out(tokenizer_dir):
    """Return a function mapping sorted (doc_id, text) rows to (start, doc_id, token_ids) rows."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")

    def tokenize_with_offsets(sorted_docs):
        token_ids = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            for _, text in sorted_docs
        ]
        return list(
            zip(
                accumulate(map(len, token_ids), initial=0),
                (doc_id for doc_id, _ in sorted_docs),
                token_ids,
            )
        )

    return tokenize_with_offsets


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (0, 1, 7, 8, 21):
        ids = np.random.default_rng(count).integers(2**bits, size=count)
        ids[-1:] = 2**bits - 1
        bitstream = sum(int(value) << i * bits for i, value in enumerate(ids))
        assert pack(ids, bits) == bitstream.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_edge_case_rows_round_trip_and_support_random_access(
    spark, vocabulary, laid_out, tmp_path
):
    docs = documents(spark, edge_case_rows())
    output_dir = tmp_path / "with space"
    write_token_files(
        with_clashing_columns(docs), vocabulary, str(output_dir), 2, text_per_file=2**20
    )
    expected = laid_out(rows(docs))
    largest_file = max(
        (output_dir / "ids").iterdir(), key=lambda path: path.stat().st_size
    )
    shutil.copy(largest_file, output_dir / "ids" / "000000-left-by-a-lost-task.ids")
    assert (
        rows(read_token_files(spark, str(output_dir)), "start", "doc_id", "token_ids")
        == expected
    )

    long_doc_tokens = max((ids for _, _, ids in expected), key=len)
    with TokenFile(str(largest_file)) as file:
        assert file.bits == 16 and largest_file.stat().st_size < 2.001 * file.starts[-1]
        doc_index = file.doc_ids.to_pylist().index(5)
        assert file.document(doc_index).tolist() == long_doc_tokens
        start = file.starts[doc_index] + IDS_PER_BLOCK - 500
        assert (
            file.read(start, start + 1_000).tolist()
            == long_doc_tokens[IDS_PER_BLOCK - 500 :][:1_000]
        )
        assert file.read(file.starts[-1], file.starts[-1]).tolist() == []
        with pytest.raises(IndexError):
            file.read(0, file.starts[-1] + 1)
    largest_file.write_bytes(largest_file.read_bytes()[:-1])
    with pytest.raises(ValueError, match="complete"):
        TokenFile(str(largest_file))


@pytest.mark.parametrize("hot_id", [None, 100])
def test_hot_doc_id_is_split_across_files_in_order(
    spark, vocabulary, laid_out, tmp_path, hot_id
):
    docs = documents(
        spark,
        [(hot_id if n % 4 else n, generate_random_text(n, 10)) for n in range(400)],
    )
    write_token_files(docs, vocabulary, str(tmp_path), 2, text_per_file=5_000)
    actual = rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    )
    assert actual == laid_out(rows(docs))
    file_sizes = [path.stat().st_size for path in (tmp_path / "ids").iterdir()]
    assert max(file_sizes) < sum(file_sizes) / 4


def test_empty_input_writes_empty_dataset(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_corpus_round_trips_in_order(spark, small_corpus, laid_out):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for start, doc_id, ids in laid_out(
            sorted(read_parquet_rows(small_corpus, "documents", "doc_id", "text"))
        )
    ]
    assert rows(packed_token_files(spark, small_corpus)) == expected
