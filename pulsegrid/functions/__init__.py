"""Column expressions: JSON decoding, time text, number text and alert text.

Every function here returns a native Spark ``Column``; none runs Python per row.
"""
