"""Library tests. They read the shared test lakes from the folder specified by TEST_DATA_DIR."""
