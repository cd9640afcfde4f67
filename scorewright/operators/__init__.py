"""DataFrame-to-DataFrame operators.  None of them collects rows to the driver; key, value
and order columns are arguments, so each works on any table of the right shape."""
