"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization.

Operators take a DataFrame of documents with a ``text`` column; cross-document operators also
require an integer ``doc_id``. Unless documented otherwise, null text is treated as empty, empty
input produces empty output, other columns pass through, and an output column overwrites an input
column of the same name.
"""

from goalpost.session import register_module_by_value

register_module_by_value(__name__)
