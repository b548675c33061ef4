"""DataFrame operators, parameterised by column names, dictionaries and bounds."""
