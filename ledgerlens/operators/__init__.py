"""DataFrame -> DataFrame operators; none collects data rows to the driver."""
