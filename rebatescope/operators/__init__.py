"""DataFrame-to-DataFrame building blocks of the rebate audit."""
