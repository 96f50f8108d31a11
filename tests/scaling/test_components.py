import pyarrow as pa

from lectern.operators import components


def test_edges_with_long_node_ids_are_merged_in_size_bounded_blocks():
    consumed_batch_bytes = []

    def generate_batches():
        for batch_index in range(100):
            node_ids = list(range(500 * batch_index, 500 * (batch_index + 1)))
            edges = pa.record_batch(
                {
                    "source": [b"%2000d" % node_id for node_id in node_ids],
                    "target": [b"hub"] * len(node_ids),
                    "source_priority": node_ids,
                    "target_priority": [-1] * len(node_ids),
                }
            )
            consumed_batch_bytes.append(edges.nbytes)
            yield edges

    merged_blocks = components._find_local_components(generate_batches())
    first_block = next(merged_blocks)
    assert sum(consumed_batch_bytes[:-1]) < components.BLOCK_BYTES
    assert set(first_block["root"].to_pylist()) == {b"hub"}
    assert sum(len(block) - 1 for block in (first_block, *merged_blocks)) == 50_000
