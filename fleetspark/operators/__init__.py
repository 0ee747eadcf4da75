"""Fleet operators: DataFrame -> DataFrame steps of the fleet model."""
