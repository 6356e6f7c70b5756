"""In-memory reference implementation of source mixing, with the same seeded randomness as the job."""

import math
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import xxhash


def spark_hash(*values):
    """Reproduce Spark's ``xxhash64``. Python integers are hashed as 64-bit longs."""
    digest = 42
    for value in values:
        if isinstance(value, int):
            value = value.to_bytes(8, "little", signed=True)
        digest = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value, digest
        )
    return digest - (digest >> 63 << 64)


def sample_hypergeometric(population, successes, draws, key):
    lower_bound = sample = max(0, draws + successes - population)
    accept_prob = 1.0
    for outcome in range(lower_bound + 1, min(draws, successes) + 1):
        numerator = (successes - outcome + 1) * (draws - outcome + 1) * accept_prob
        accept_prob = numerator / (
            numerator + outcome * (population - successes - draws + outcome)
        )
        if (spark_hash(key, outcome) % 2**64 >> 11) / 2**53 < accept_prob:
            sample = outcome
    return sample


def generate_permutation(size, key):
    indices = list(range(size))
    for step in map(np.int32, range(1, 33)):
        pairs = ((index, (spark_hash(key, step) - index) % size) for index in indices)
        indices = [pair[spark_hash(key, step, max(pair)) < 0] for pair in pairs]
    return indices


def allocate_blocks_to_shards(quotas, n_shards, seed):
    """Yield (shard, source, first slot, block count) for each non-empty allocation."""
    capacities = [
        (sum(quotas) + n_shards - 1 - shard) // n_shards for shard in range(n_shards)
    ]

    def sample_counts(counts, draws, node, source):
        if len(counts) == 1 or not draws:
            return [draws] * len(counts)
        left = counts[: len(counts) // 2]
        right = counts[len(counts) // 2 :]
        key = spark_hash(np.int32(seed), *node, source, len(counts))
        n = sample_hypergeometric(sum(counts), sum(left), draws, key)
        return sample_counts(left, n, node, source) + sample_counts(
            right, draws - n, node, source + len(left)
        )

    def allocate(counts, slots, shard, width):
        if width == 1:
            yield from (
                (shard, source, slots[source], n)
                for source, n in enumerate(counts)
                if n
            )
            return
        half = width // 2
        left_counts = sample_counts(
            counts, sum(capacities[shard : shard + half]), (shard, width), 0
        )
        right_counts = np.subtract(counts, left_counts).tolist()
        right_slots = np.add(slots, left_counts).tolist()
        yield from allocate(left_counts, slots, shard, half)
        yield from allocate(right_counts, right_slots, shard + half, half)

    padded = quotas + [0] * (2 ** (len(quotas) - 1).bit_length() - len(quotas))
    return allocate(padded, [0] * len(padded), 0, 2 ** (n_shards - 1).bit_length())


def sample_blocks(rows, source_key, quota, config):
    """Return (epoch, words) per slot, with each word as (document position, doc ID, word index)."""
    seed = np.int32(config.seed)
    block_size = config.block_words

    def shuffle_key(row):
        digest = spark_hash(source_key, row[1] or "")
        key = spark_hash(seed, str(digest) if row[0] is None else f"{row[0]}:{digest}")
        return key % math.ceil(math.sqrt(len(rows))), key

    words = [
        (doc_position, doc_id, word_index)
        for doc_position, (doc_id, text) in enumerate(sorted(rows, key=shuffle_key))
        for word_index in range(len((text or "").split()))
    ]
    n_full_blocks = len(words) // block_size
    block_order = [
        *generate_permutation(n_full_blocks, spark_hash(seed, "block", source_key)),
        n_full_blocks,
    ]
    blocks = [
        block
        for n in block_order
        if (block := words[n * block_size : (n + 1) * block_size])
    ]
    samples = [(epoch, block) for epoch in range(config.max_epochs) for block in blocks]
    offsets = accumulate((len(block) for _, block in samples), initial=0)
    samples = [
        (epoch, block[: quota - n])
        for (epoch, block), n in zip(samples, offsets)
        if n < quota
    ]
    return [
        samples[i]
        for i in generate_permutation(
            len(samples), spark_hash(seed, "turn", source_key)
        )
    ]


def spans(rows, targets, config):
    """Return (shard, position, doc ID, epoch, first word, word count) for each span in the mix."""
    sources = sorted(
        ("" if source is None else f"={source}", source) for source in targets
    )
    blocks_by_source = [
        sample_blocks(
            [r[:2] for r in rows if r[2] == name],
            source_key,
            round(targets[name]),
            config,
        )
        for source_key, name in sources
    ]
    quotas = list(map(len, blocks_by_source))
    shards = defaultdict(list)
    n_shards = math.ceil(sum(quotas) / config.blocks_per_shard)
    for shard, source, first_slot, count in allocate_blocks_to_shards(
        quotas, n_shards, config.seed
    ):
        for slot in range(first_slot, first_slot + count):
            key = spark_hash(np.int32(config.seed), sources[source][0], slot)
            epoch, block = blocks_by_source[source][slot]
            for (doc_position, doc_id), doc_words in groupby(
                block, key=lambda word: word[:2]
            ):
                word_indices = [word_index for *_, word_index in doc_words]
                shards[shard].append(
                    (
                        key,
                        doc_position,
                        doc_id,
                        epoch,
                        word_indices[0],
                        len(word_indices),
                    )
                )
    return [
        (shard, position, *span[2:])
        for shard, shard_spans in shards.items()
        for position, span in enumerate(sorted(shard_spans))
    ]
