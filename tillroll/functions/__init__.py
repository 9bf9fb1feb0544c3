"""Column expressions for order ids, file names, money and CSV text. Input columns are passed by name."""
