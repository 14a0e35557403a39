"""Text preparation for language-model training: archiving, extraction, filtering and packing.

Nothing else in ``offblock`` depends on this subpackage.
"""
