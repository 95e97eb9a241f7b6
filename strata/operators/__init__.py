"""Generic DataFrame -> DataFrame operators.  None of them knows a column name of its own;
the screening preset in :mod:`strata.plans.screening` configures them."""
