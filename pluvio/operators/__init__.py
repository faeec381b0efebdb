"""DataFrame operators: preparation, fill levels, imputation, scaling, splits,
neighbours and oversampling, networks and evaluation."""
