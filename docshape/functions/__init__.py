"""Column expressions used inside the operators."""

from docshape.functions.bson import bson_document_size, bson_value_size, index_digits_total, element_size

__all__ = [
    "bson_document_size", "bson_value_size", "index_digits_total", "element_size",
    
]
