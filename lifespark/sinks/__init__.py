"""Writers: delimited text export and the dated run store."""
