{{resolutions_denorm}}
