"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Unless documented otherwise, operators read the columns `doc_id` (an integer) and `text` and ignore all others,
regardless of name. They treat null text as empty, return a result for every input row (including duplicates and
rows with a null id), and return an empty result for empty input.
"""

from marketloom.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)
