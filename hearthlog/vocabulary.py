"""Appliance wire protocol constants and collector timing defaults."""

# Event types pushed by appliances.
KEEP_ALIVE = "KEEP-ALIVE"
STATUS = "STATUS"
EVENT = "EVENT"
NOTIFY = "NOTIFY"
CONNECTED = "CONNECTED"
DISCONNECTED = "DISCONNECTED"
PAIRED = "PAIRED"
DEPAIRED = "DEPAIRED"

# Event types for responses to a collector's polls.
REQUEST_SUFFIX = "-REQUEST"
STATUS_REQUEST = "STATUS-REQUEST"
SETTINGS_REQUEST = "SETTINGS-REQUEST"
ACTIVE_PROGRAM_REQUEST = "ACTIVE-PROGRAM-REQUEST"
SELECTED_PROGRAM_REQUEST = "SELECTED-PROGRAM-REQUEST"

# All appliance-level event types. Keep-alives are excluded because they are feed-level.
APPLIANCE_KINDS = (
    STATUS,
    EVENT,
    NOTIFY,
    CONNECTED,
    DISCONNECTED,
    PAIRED,
    DEPAIRED,
    STATUS_REQUEST,
    SETTINGS_REQUEST,
    ACTIVE_PROGRAM_REQUEST,
    SELECTED_PROGRAM_REQUEST,
)

# Event type for the triggers a collector generates at startup.
START_UP = "START-UP"

# Sentinel ID for stored events that have no appliance.
NO_APPLIANCE = ""

# Item keys.
ACTIVE_PROGRAM = "BSH.Common.Root.ActiveProgram"
SELECTED_PROGRAM = "BSH.Common.Root.SelectedProgram"
OPERATION_STATE = "BSH.Common.Status.OperationState"
LOCAL_CONTROL = "BSH.Common.Status.LocalControlActive"
REMAINING_TIME = "BSH.Common.Option.RemainingProgramTime"
PROGRAM_FINISHED = "BSH.Common.Event.ProgramFinished"

# Substrings that identify an item key's category.
ALERT_KEY_FRAGMENT = ".Event."
OPTION_KEY_FRAGMENT = ".Option."
SETTING_KEY_FRAGMENT = ".Setting."

# Options that track time or progress, as opposed to user-selected options.
COUNTER_OPTIONS = (
    REMAINING_TIME,
    "Unit.Shared.Option.Progress",
    "Unit.Shared.Option.StartsIn",
)

# Item values.
RUN = "BSH.Common.EnumType.OperationState.Run"
PAUSE = "BSH.Common.EnumType.OperationState.Pause"
ABORTING = "BSH.Common.EnumType.OperationState.Aborting"
DELAYED_START = "BSH.Common.EnumType.OperationState.DelayedStart"
FINISHED = "BSH.Common.EnumType.OperationState.Finished"
ERROR = "BSH.Common.EnumType.OperationState.Error"
ACTIVE_STATES = (RUN, PAUSE, ABORTING, DELAYED_START)
PRESENT = "BSH.Common.EnumType.EventPresentState.Present"

# Error keys returned in poll responses.
NO_PROGRAM_ACTIVE = "SDK.Error.NoProgramActive"
NO_PROGRAM_SELECTED = "SDK.Error.NoProgramSelected"
WRONG_OPERATION_STATE = "SDK.Error.WrongOperationState"
UNSUPPORTED_OPERATION = "SDK.Error.UnsupportedOperation"
OFFLINE = "SDK.Error.HomeAppliance.Connection.Initialization.Failed"
RATE_LIMITED = "429"

# Default timings, in seconds.
SESSION_GAP_SECONDS = 5400
THROTTLE_SECONDS = 300
REQUEST_DELAY_SECONDS = 1.5
IDLE_TIMEOUT_SECONDS = 120
FLUSH_SECONDS = 300
REFRESH_SECONDS = 6 * 3600
