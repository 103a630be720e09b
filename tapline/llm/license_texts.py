"""Notices by which texts commonly name their license, and passages of the license texts themselves."""

LICENSE_TEXTS = {
    "Apache-2.0": "Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "GPL header": (
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MIT": "under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "AGPL header": (
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation"),
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "LGPL header": (
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation"),
    "CC0-1.0": "CC0 1.0 Universal",
    "CC0 waiver": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    "CC0 dedication": (
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
        "Affirmer's Copyright and Related Rights"),
    "GPL-2.0 title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1 title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0 title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0 title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0 title": "Apache License Version 2.0, January 2004",
}

# Other names by which notices call a license, each matched as it stands.
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License v3", "under the AGPLv3", "under the AGPL-3.0"),
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "under Apache 2.0"),
    "BSL-1.0": ("Boost Software License",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 License"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0",),
    "CC0-1.0": ("under CC0",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"),
    "EUPL-1.2": ("European Union Public Licence v1.2", "European Union Public Licence 1.2", "under the EUPL"),
    "GPL-2.0": ("GNU General Public License v2", "under the GPLv2", "under the GPL-2.0"),
    "GPL-3.0": ("GNU General Public License v3", "under the GPLv3", "under the GPL-3.0"),
    "ISC": ("under the ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License v2.1", "under the LGPLv2.1", "under the LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License v3", "under the LGPLv3", "under the LGPL-3.0"),
    "MIT": ("under MIT License", "under an MIT License", "License: MIT"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "Unlicense": ("under the Unlicense",),
}
LICENSE_TEXTS |= {f"{license} name {k}": name for license, names in _NAMES.items() for k, name in enumerate(names, 1)}
LICENSE_TEXTS |= {f"{license} SPDX": f"SPDX-License-Identifier: {license}" for license in _NAMES}
