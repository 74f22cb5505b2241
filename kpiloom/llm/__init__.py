"""Training-data preparation: tokenizing, deduplication, quality, privacy and packing.

Each module holds one operator; ``kpiloom.llm.jobs`` applies the operators to whole tables.
Nothing outside this subpackage imports it.
"""
