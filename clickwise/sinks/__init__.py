"""Result sinks: catalog tables, JDBC tables and key-value stores."""
