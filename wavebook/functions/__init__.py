"""Column expressions shared by the operators. All of them run inside the JVM.

Some are also available as SQL strings (``*_sql``). Operators that repeat an expression for every
variable use these, because each Column operation is a JVM call and the overhead adds up to seconds.
"""
