SELECT edition, date, mhu, dau_28, mhdau, dau, installs FROM ${edition_days}
