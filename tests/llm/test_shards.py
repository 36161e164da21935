from hashlib import md5, sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.feistel import FeistelPermutation
from tallymill.llm.shards import ShardReader, write_shards
from tests.support.stops import losing_executor_data
from tests.support.tables import create_df
from tests.support.work import work_done

SEPARATOR_TOKEN_ID = 0
SMALL_SHARD_OPTIONS = {"sequence_length": 16, "shard_sequences": 25}


def make_tokenized_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, token_ids array<int>").repartition(
        3, "doc_id"
    )


def make_token_rows(largest_id=999):
    rng = Random(1)
    rows = [
        (n, [rng.randint(1, 999) for _ in range(rng.randrange(40))]) for n in range(80)
    ]
    return [*rows, rows[5], (None, [7]), (90, None), (91, [largest_id] * 1000)]


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, "key")(np.arange(size))) == list(range(size))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key)(indices) for key in "ab"
    )
    for x, y in [
        (indices, permuted_a),
        (permuted_a, permuted_b),
        (permuted_a[1:], permuted_a[:-1]),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.04
    assert FeistelPermutation(10**15, "a")([10**15 - 1])[0] < 10**15
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a")([5])


@pytest.mark.parametrize("largest_id, token_bytes", [(65_535, 2), (65_536, 4)])
def test_shards_contain_every_document_exactly_once(
    spark, tmp_path, largest_id, token_bytes
):
    rows = make_token_rows(largest_id)
    shard_dir = str(tmp_path / "some shards")
    docs_df = make_tokenized_df(spark, rows).withColumns(
        {"slot": lit("x"), "data": lit(1)}
    )
    index = (
        write_shards(docs_df, shard_dir, SEPARATOR_TOKEN_ID, **SMALL_SHARD_OPTIONS)
        .orderBy("slot")
        .collect()
    )
    sequences = list(ShardReader(shard_dir).sequences())

    assert [entry.slot for entry in index] == list(range(len(sequences)))
    assert {len(data) for data in read_shard_bytes(shard_dir)[:-1]} == {
        25 * 16 * token_bytes
    }
    for entry, sequence in zip(index, sequences):
        stored_bytes = read_shard_bytes(shard_dir)[entry.shard][entry.byte_offset :][
            : 16 * token_bytes
        ]
        assert (
            stored_bytes == sequence.tobytes()
            and sha256(stored_bytes).hexdigest() == entry.sha256
        )

    unshuffled = sorted(index, key=lambda entry: entry.sequence_id)
    assert unshuffled != index
    unpacked_docs, tokens = [], []
    for entry in unshuffled:
        doc_ids = iter(entry.doc_ids)
        for token in sequences[entry.slot][: entry.n_tokens].tolist():
            tokens.append(token)
            if token == SEPARATOR_TOKEN_ID:
                unpacked_docs.append((next(doc_ids), tokens[:-1]))
                tokens = []
    assert sorted(unpacked_docs, key=repr) == sorted(
        ((n, ids or []) for n, ids in rows), key=repr
    )


def test_reader_resumes_at_any_slot_and_output_is_identical_after_executor_loss(
    spark, tmp_path
):
    baseline_dir = str(tmp_path / "first")
    recovered_dir = str(tmp_path / "second")
    write_shards(
        make_tokenized_df(spark, make_token_rows()),
        baseline_dir,
        SEPARATOR_TOKEN_ID,
        **SMALL_SHARD_OPTIONS,
    )
    with losing_executor_data(spark, first_after=0.1):
        write_shards(
            make_tokenized_df(spark, make_token_rows()[::-1]),
            recovered_dir,
            SEPARATOR_TOKEN_ID,
            **SMALL_SHARD_OPTIONS,
        )
    assert read_shard_bytes(baseline_dir) == read_shard_bytes(recovered_dir)

    all_sequences = [
        sequence.tolist() for sequence in ShardReader(baseline_dir).sequences()
    ]
    for slot in (1, 50, 77, len(all_sequences)):
        assert [
            sequence.tolist() for sequence in ShardReader(baseline_dir).sequences(slot)
        ] == all_sequences[slot:]
    with pytest.raises(FileExistsError):
        write_shards(make_tokenized_df(spark, []), baseline_dir, SEPARATOR_TOKEN_ID)


def build_expected_bytes(rows, key, token_bytes):
    def keyed_hash(row):
        doc_id = "null" if row[0] is None else row[0]
        ids = row[1] or []
        doc_token_bytes = 4 if max(ids, default=0) > 65_535 else 2
        data = b"".join(token.to_bytes(doc_token_bytes, "little") for token in ids)
        return md5(f"{key} {doc_id} {len(ids)} ".encode() + data).digest()

    stream = [
        token
        for _, ids in sorted(rows, key=keyed_hash)
        for token in (*(ids or []), SEPARATOR_TOKEN_ID)
    ]
    stream += [SEPARATOR_TOKEN_ID] * (-len(stream) % 16)
    slots = FeistelPermutation(len(stream) // 16, key)(range(len(stream) // 16))
    tokens = (
        token
        for sequence_id in np.argsort(slots)
        for token in stream[16 * sequence_id :][:16]
    )
    return b"".join(token.to_bytes(token_bytes, "little") for token in tokens)


@pytest.mark.parametrize(
    "partitions, waves, width", [(1, 1, 2), (3, 3, 2), (7, 2, 2), (7, 1, 4)]
)
def test_shard_bytes_depend_only_on_rows_and_key(
    spark, output_dir, partitions, waves, width
):
    rows = make_token_rows(largest_id=256**width // 2 - 1)
    docs_df = make_tokenized_df(spark, rows).repartition(partitions)
    write_shards(
        docs_df,
        output_dir,
        SEPARATOR_TOKEN_ID,
        key="é 1",
        waves=waves,
        **SMALL_SHARD_OPTIONS,
    )
    assert b"".join(read_shard_bytes(output_dir)) == build_expected_bytes(
        rows, "é 1", width
    )


def test_input_is_scanned_once(spark, tmp_path, output_dir):
    make_tokenized_df(spark, make_token_rows()).write.parquet(
        path := str(tmp_path / "encoded.parquet")
    )
    with work_done(spark) as metrics:
        write_shards(
            spark.read.parquet(path),
            output_dir,
            SEPARATOR_TOKEN_ID,
            **SMALL_SHARD_OPTIONS,
        )
    assert metrics.scans_of("encoded") == 1


def test_empty_input_writes_no_shards(spark, output_dir):
    assert (
        write_shards(
            make_tokenized_df(spark, []), output_dir, SEPARATOR_TOKEN_ID
        ).collect()
        == []
    )
    assert list(ShardReader(output_dir).sequences()) == []
