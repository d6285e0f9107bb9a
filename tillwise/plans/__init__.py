"""The jobs: each function returns the DataFrame of one published table or
report, built lazily from the raw tables of a data folder."""
