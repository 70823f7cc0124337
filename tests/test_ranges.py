"""Liftover through hand-made blocks: both block edges, a gap, reverse strand, spanning rows."""

from cohortkit.operators.ranges import lift_positions


def test_lift_edges_gap_and_reverse_strand(spark):
    blocks = spark.createDataFrame(
        [("1", 100, 200, "1", 1100, "+"),
         ("1", 300, 400, "1b", 5000, "-"),
         ("2", 0, 3_000_000, "2", 10, "+")],
        "chromosome string, block_start long, block_end long, target_chromosome string, target_start long, strand string")
    variants = spark.createDataFrame(
        [(1, "1", 100, 100),      # first base of a block
         (2, "1", 199, 199),      # last base of a block
         (3, "1", 200, 200),      # first base after it: the gap
         (4, "1", 310, 312),      # reverse strand
         (5, "1", 195, 305),      # spans two blocks
         (6, "2", 2_500_000, 2_500_001),  # block spanning several bins
         (7, "3", 5, 5),          # chromosome without blocks
         (8, None, 5, 5)],
        "id long, chromosome string, start_position long, end_position long")
    rows = lift_positions(variants, blocks.union(blocks)).collect()
    got = {r.id: (r.lifted_chromosome, r.lifted_start, r.lifted_end) for r in rows if r.lifted_start}
    assert got == {
        1: ("1", 1100, 1100),
        2: ("1", 1199, 1199),
        4: ("1b", 5000 + 399 - 312, 5000 + 399 - 310),
        6: ("2", 2_500_010, 2_500_011),
    }
    assert sorted(r.id for r in rows if r.lifted_chromosome is None) == [3, 5, 7, 8]
