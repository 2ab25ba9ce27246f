"""``DataFrame -> DataFrame`` operators over the event logs."""
