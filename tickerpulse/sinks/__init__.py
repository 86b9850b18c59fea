"""Writers: the keyed result table, landing files, message logs, quarantines."""
