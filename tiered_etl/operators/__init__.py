"""Generic DataFrame operators: functions from DataFrame to DataFrame that trigger no action."""
