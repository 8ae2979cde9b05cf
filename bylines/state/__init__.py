"""State that the incremental and streaming jobs persist between batches.

The ledger converts changes into added and retracted listings. Stores apply these deltas to the partial aggregates
saved with each author's profile or metrics. Batch IDs increase monotonically, and each table writes only changed
keys and skips committed batches, so a job can be safely interrupted at any point.
"""
