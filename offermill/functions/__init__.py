"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings (usually column names) and returns one for use in
`selectExpr`, `F.expr`, a lambda body or a view definition. All expressions run in the JVM.
"""
