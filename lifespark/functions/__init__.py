"""Column expressions shared by the jobs: date handling, validation rules,
text rendering and delimiter decoding. Everything here returns a ``Column``
and stays inside Spark's code-generated expressions."""
