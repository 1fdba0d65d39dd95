"""Prepare text for language-model training: archiving, filtering, deduplication and encoding.

Nothing else in Launchboard depends on this package. All of its operators follow these rules:

- Text is never truncated, and null text is treated as an empty string.
- Operators ignore columns they do not reference. Added columns overwrite input columns with the
  same name.
- Empty input produces an empty result with the same output schema.
- Results do not depend on partitioning, so a retried task produces the same rows.
"""
